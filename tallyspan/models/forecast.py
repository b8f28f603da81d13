"""Forecasting of daily unique users per account.

Counts are modelled as ln(1 + users), with recent weeks weighted more heavily. High-traffic
accounts use their own weekday average. Low-traffic accounts have too little data for that, so
their forecast shrinks toward their overall level, scaled by their client's weekly seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    inline,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from tallyspan.functions.lookback import in_date_range, days_before
from tallyspan.joins import join_lookup
from tallyspan.models.outcome import ModelResult
from tallyspan.operators.trends import count_daily_account_users
from tallyspan.storage.scratch import checkpoint_to_scratch

HISTORY_WEEKS = 8
WEEKLY_DECAY = 0.85

_ACCOUNT_KEY = ("client", "account_id")


def forecast_users(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> ModelResult:
    """Return the daily `forecast` and actual `n_users` per recently active account from `cutoff`.

    The report compares RMSLE with a seasonal naive baseline that repeats each weekday's last count.
    """
    start = days_before(cutoff, 7 * HISTORY_WEEKS)
    end = cutoff + timedelta(days=horizon_days)
    daily = checkpoint_to_scratch(
        count_daily_account_users(events.filter(in_date_range(start, end)))
    )
    days_ahead = sequence("weekday", lit(horizon_days - 1), lit(7))
    forecasts = (
        _forecast_by_weekday(daily.filter(col("event_date") < cutoff), cutoff)
        .filter(col("weekday") < horizon_days)
        .withColumn("days_ahead", explode(days_ahead))
        .withColumn("event_date", date_add(lit(cutoff), col("days_ahead")))
        .join(daily, [*_ACCOUNT_KEY, "event_date"], "left")
        .fillna({"n_users": 0})
    )
    report = forecasts.agg(
        _rmsle("forecast").alias("error"), _rmsle("last_count").alias("baseline_error")
    )
    return ModelResult(
        forecasts.select(*_ACCOUNT_KEY, "event_date", "n_users", "forecast"), report
    )


def _forecast_by_weekday(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute the forecast and last count per account and `weekday` (0 is the cutoff's weekday)."""
    offset = datediff("event_date", lit(cutoff))
    total_weight = sum(WEEKLY_DECAY**week for week in range(HISTORY_WEEKS))
    weighted = (
        log1p("n_users") * F.pow(WEEKLY_DECAY, floor((-offset - 1) / 7)) / total_weight
    )

    def aggregate_weekday(weekday: int) -> Column:
        return struct(
            lit(weekday).alias("weekday"),
            F.sum(when(pmod(offset, 7) == weekday, weighted).otherwise(0)).alias("own"),
            F.sum(when(offset == weekday - 7, col("n_users")).otherwise(0)).alias(
                "last_count"
            ),
        )

    week = array(*map(aggregate_weekday, range(7)))
    weekday_stats = (
        history.groupBy(*_ACCOUNT_KEY)
        .agg(week.alias("week"), (F.sum(weighted) / 7).alias("level"))
        .select(*_ACCOUNT_KEY, "level", inline("week"))
    )
    seasonality = weekday_stats.groupBy("client", "weekday").agg(
        (F.sum("own") / F.sum("level")).alias("rhythm")
    )
    level = col("level")
    account_weight = level / (level + 1)
    log_forecast = account_weight * col("own") + (1 - account_weight) * level * col(
        "rhythm"
    )
    with_seasonality = join_lookup(weekday_stats, seasonality, ["client", "weekday"])
    return with_seasonality.withColumn("forecast", expm1(log_forecast))


def _rmsle(prediction_col: str) -> Column:
    return sqrt(avg((log1p(prediction_col) - log1p("n_users")) ** 2))
