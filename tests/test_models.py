"""Tests that the models outperform their baselines on holdout days without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyspan.models.forecast import forecast_users
from tallyspan.models.lapse import predict_churn
from tallyspan.models.recommendations import recommend_modules
from tallyspan.models.segments import segment_users
from tallyspan.queries import models
from tallyspan.queries.inputs import usage_events
from tests.helpers import (
    AS_OF,
    ago,
    assert_matches_sql,
    connect_duckdb,
    make_event,
    make_df,
    rows,
)

AS_OF_DATE_SQL = f"DATE '{AS_OF}'"

HISTORY_SQL = f"""
WITH uses AS (
    SELECT client, user_id, module, min(event_date) < {AS_OF_DATE_SQL} - 90 AS known
    FROM usage_events
    WHERE user_id IS NOT NULL AND module IS NOT NULL AND event_date < {AS_OF_DATE_SQL} GROUP BY ALL
), candidates AS (
    SELECT client, user_id, module, uses.known IS NOT NULL AS adopted,
        row_number() OVER (PARTITION BY client, user_id ORDER BY n DESC, module) AS popularity
    FROM (SELECT DISTINCT client, user_id FROM uses WHERE known)
    JOIN (SELECT client, module, count(*) AS n FROM uses WHERE known GROUP BY ALL) USING (client)
    LEFT JOIN uses USING (client, user_id, module) WHERE uses.known IS NOT TRUE
)"""

OBSERVED_COLUMNS_SQL = {
    models.predict_user_lapse: f"""
        SELECT client, user_id, CAST(min(age) FILTER (age > 30) - 30 AS INT) AS days_idle,
            min(age) > 30 AS lapsed
        FROM (SELECT *, {AS_OF_DATE_SQL} - event_date AS age FROM usage_events)
        WHERE user_id IS NOT NULL AND age BETWEEN 1 AND 120 GROUP BY ALL HAVING max(age) > 30""",
    models.segment_users: f"""
        SELECT client, user_id, count(DISTINCT event_date) AS n_days,
            count(DISTINCT module) AS n_modules, count(DISTINCT activity) AS n_activities
        FROM usage_events WHERE user_id IS NOT NULL AND {AS_OF_DATE_SQL} - event_date BETWEEN 1 AND 90
        GROUP BY ALL""",
    models.recommend_modules: f"""{HISTORY_SQL}
        SELECT client, user_id, CAST(popularity AS INT) AS place
        FROM candidates WHERE place <= 3""",
    models.forecast_account_users: f"""
        WITH known AS (FROM usage_events WHERE account_id IS NOT NULL AND user_id IS NOT NULL),
        days AS (
            SELECT DISTINCT client, account_id, {AS_OF_DATE_SQL} - CAST(n AS INT) AS event_date
            FROM known, range(1, 15) AS ages(n) WHERE {AS_OF_DATE_SQL} - known.event_date BETWEEN 15 AND 70
        )
        SELECT client, account_id, event_date, count(DISTINCT user_id) AS n_users
        FROM days LEFT JOIN known USING (client, account_id, event_date) GROUP BY ALL""",
}


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", OBSERVED_COLUMNS_SQL)
def test_observed_columns_match_sql_and_predictions_are_not_null(
    spark, request, query, tables
):
    tables_dir = request.getfixturevalue(tables)
    sql = OBSERVED_COLUMNS_SQL[query]
    result = query(spark, tables_dir)
    observed_columns = connect_duckdb(tables_dir).sql(sql).columns
    assert_matches_sql(result.dropna().select(*observed_columns), tables_dir, sql)


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_model_meets_baseline_thresholds(spark, large_tables):
    result = predict_churn(usage_events(spark, large_tables), ago(30))
    users = result.rows.toPandas()
    expected = {
        ("area_under_roc", "model"): area_under_roc(users.probability, users.lapsed),
        ("area_under_roc", "days_idle"): area_under_roc(users.days_idle, users.lapsed),
        ("mean_squared_error", "model"): (
            (users.probability - users.lapsed) ** 2
        ).mean(),
        ("mean_squared_error", "best_constant"): users.lapsed.var(ddof=0),
    }
    auc, days_idle_auc, mse, constant_mse = expected.values()
    assert auc >= days_idle_auc - 0.02
    assert mse <= 0.9 * constant_mse
    reported = {
        (metric, predictor): value
        for metric, predictor, value in result.report.collect()
    }
    assert reported == pytest.approx(expected, abs=1e-3)


def test_churn_model_falls_back_without_training_labels(spark):
    predictions = predict_churn(make_df(spark, [make_event(31)]), ago(30)).rows
    assert [tuple(row) for row in predictions.collect()] == [("acme", 1, 1, True, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_are_ordered_by_usage(spark, data_root, scale):
    result = segment_users(usage_events(spark, str(data_root / scale)), AS_OF)
    users = result.rows.toPandas()
    features = np.log1p(users[["n_days", "n_modules", "n_activities"]])
    centroids = features.groupby(users.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(users)), users.segment]
    assert assigned_squared_distances.mean() <= 0.2 * features.var(ddof=0).sum()
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.9
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    report = result.report.orderBy("segment").toPandas()
    assert report.n_users.tolist() == np.bincount(users.segment).tolist()
    assert report.filter(like="log_").to_numpy() == pytest.approx(centroids)


def test_segmentation_handles_fewer_points_than_clusters(spark):
    events = [
        make_event(user_id=1),
        make_event(user_id=2),
        make_event(user_id=3, module=None, activity=None),
    ]
    segmented = segment_users(make_df(spark, events), AS_OF).rows
    assert dict(segmented.select("user_id", "segment").collect()) == {1: 1, 2: 1, 3: 0}


def test_recommendations_outperform_popularity_baseline(spark, large_tables):
    result = recommend_modules(usage_events(spark, large_tables), ago(90), AS_OF)
    connection = connect_duckdb(large_tables)
    connection.register("suggested", result.rows.toArrow())
    n_valid, n_hits, n_popularity_hits, n_adopters = connection.sql(f"""{HISTORY_SQL}
        SELECT count(DISTINCT (client, user_id, module)) FILTER (place IS NOT NULL),
            count(DISTINCT (client, user_id)) FILTER (adopted AND place IS NOT NULL),
            count(DISTINCT (client, user_id)) FILTER (adopted AND popularity <= 3),
            count(DISTINCT (client, user_id)) FILTER (adopted)
        FROM candidates LEFT JOIN suggested USING (client, user_id, module, adopted)
    """).fetchall()[0]
    assert n_valid == result.rows.count()
    assert n_hits > n_popularity_hits
    assert result.report.first()[:3] == (n_adopters, n_hits, n_popularity_hits)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_tables):
    result = forecast_users(usage_events(spark, large_tables), ago(14))
    connection = connect_duckdb(large_tables)
    connection.register("forecasts", result.rows.toArrow())
    min_forecast, rmsle, baseline_rmsle = connection.sql(f"""
        WITH last_week AS (
            SELECT client, account_id, isodow(event_date) AS weekday, count(DISTINCT user_id) AS n
            FROM usage_events WHERE {AS_OF_DATE_SQL} - event_date BETWEEN 15 AND 21 GROUP BY ALL
        )
        SELECT min(forecast), sqrt(avg(ln((1 + forecast) / (1 + n_users)) ** 2)),
            sqrt(avg(ln((1 + coalesce(n, 0)) / (1 + n_users)) ** 2))
        FROM (SELECT *, isodow(event_date) AS weekday FROM forecasts)
        LEFT JOIN last_week USING (client, account_id, weekday)
    """).fetchall()[0]
    assert min_forecast >= 0
    assert rmsle <= 0.9 * baseline_rmsle
    assert tuple(result.report.first()) == pytest.approx((rmsle, baseline_rmsle))


@pytest.mark.parametrize(
    "learn",
    [
        lambda events: predict_churn(events, ago(30)).rows.select(
            "client", "user_id", F.round("probability", 9)
        ),
        lambda events: recommend_modules(events, ago(30), AS_OF).rows.drop("adopted"),
        lambda events: forecast_users(events, ago(30)).rows.select(
            "client", "account_id", "event_date", F.round("forecast", 9)
        ),
    ],
    ids=["lapse", "recommendations", "forecast"],
)
def test_predictions_ignore_holdout_and_duplicate_events(spark, data_root, learn):
    events = usage_events(spark, str(data_root / "sf0.01"))
    training_events = events.where(col("event_date") < ago(30))
    assert rows(learn(training_events.union(training_events))) == rows(learn(events))
