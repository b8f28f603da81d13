"""Machine learning queries. Each saves its model report to the warehouse and logs it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspan.functions.lookback import days_before
from tallyspan.models import forecast, lapse, recommendations, segments
from tallyspan.models.outcome import ModelResult
from tallyspan.queries.inputs import AS_OF, usage_events
from tallyspan.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def predict_user_lapse(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each user's churn probability 30 days before `as_of`, with the actual outcome."""
    cutoff = days_before(as_of, lapse.HORIZON_DAYS)
    return _report_outcome(
        "lapse_quality", lapse.predict_churn(usage_events(spark, tables_dir), cutoff)
    )


def segment_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Segment users by usage in the last 90 days, from 0 (occasional) to 4 (heavy)."""
    return _report_outcome(
        "segments", segments.segment_users(usage_events(spark, tables_dir), as_of)
    )


def recommend_modules(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend three unused modules per user as of 90 days ago and flag those adopted since."""
    events = usage_events(spark, tables_dir)
    cutoff = days_before(as_of, 90)
    return _report_outcome(
        "hit_rates", recommendations.recommend_modules(events, cutoff, as_of)
    )


def forecast_account_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest each account's daily active user forecast against the last two weeks of actuals."""
    events = usage_events(spark, tables_dir)
    cutoff = days_before(as_of, 14)
    return _report_outcome("forecast_error", forecast.forecast_users(events, cutoff))


def _report_outcome(report_name: str, result: ModelResult) -> DataFrame:
    saved_report = Warehouse.fresh(result.rows.sparkSession).save_report(
        report_name, result.report
    )
    log.info("%s: %s", report_name, [row.asDict() for row in saved_report.collect()])
    return result.rows
