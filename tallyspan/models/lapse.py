"""Churn prediction: which recently active users will have no activity in the next 30 days.

A logistic regression is trained on earlier cutoffs whose labels were fully observed before the
prediction cutoff. To avoid leakage, events on or after that cutoff are used only for evaluation.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    try_divide,
    var_pop,
    when,
)

from tallyspan.functions.lookback import in_date_range, days_before
from tallyspan.models.outcome import ModelResult
from tallyspan.storage.scratch import checkpoint_to_scratch

HISTORY_DAYS = 90
HORIZON_DAYS = 30

_USER_KEY = ("client", "user_id")
_FEATURES = ("days_idle", "days_known", "days_7", "days_30", "days_90", "most_modules")


def predict_churn(
    events: DataFrame, cutoff: date, n_training_cutoffs: int = 3
) -> ModelResult:
    """Return each user's churn `probability` and actual outcome, with an evaluation report.

    The model is trained on all users as of `n_training_cutoffs` earlier dates, 30 days apart.
    """
    examples = checkpoint_to_scratch(
        _build_examples(events, cutoff, n_training_cutoffs)
    )
    is_current = col("cutoff") == cutoff
    probability = _fit_churn_probability(examples.filter(~is_current))
    scored = examples.filter(is_current).withColumn("probability", probability)
    predictions = scored.select(*_USER_KEY, "days_idle", "lapsed", "probability")
    return ModelResult(predictions, quality(predictions))


def quality(predictions: DataFrame) -> DataFrame:
    """Report ROC AUC against a `days_idle` baseline and MSE against the best constant predictor.

    Probabilities are rounded to four decimals for ranking, which bounds the ROC histogram's size.
    """
    label = col("lapsed").cast("double")
    mse_df = predictions.agg(
        avg((col("probability") - label) ** 2).alias("model"),
        var_pop(label).alias("best_constant"),
    ).unpivot([], None, "predictor", "value")

    histogram = (
        predictions.withColumn("model", F.round("probability", 4))
        .unpivot("lapsed", ["model", "days_idle"], "predictor", "score")
        .groupBy("predictor", "score")
        .agg(F.sum(label).alias("n_lapsed"), F.sum(1 - label).alias("n_stayed"))
    )
    cumulative_retained = F.sum("n_stayed").over(
        Window.partitionBy("predictor").orderBy("score")
    )
    n_pairs = F.sum("n_lapsed") * F.sum("n_stayed")
    auc_df = (
        histogram.withColumn("outranked", cumulative_retained - col("n_stayed") / 2)
        .groupBy("predictor")
        .agg(
            try_divide(F.sum(col("n_lapsed") * col("outranked")), n_pairs).alias(
                "value"
            )
        )
    )
    return auc_df.select(lit("area_under_roc").alias("metric"), "*").union(
        mse_df.select(lit("mean_squared_error"), "*")
    )


def _build_examples(
    events: DataFrame, cutoff: date, n_training_cutoffs: int
) -> DataFrame:
    """Build features and labels for users active before `cutoff` and each training cutoff."""
    cutoffs = [
        days_before(cutoff, n * HORIZON_DAYS) for n in range(n_training_cutoffs + 1)
    ]
    user_days = (
        events.filter(
            _in_history_or_horizon(lit(cutoffs[-1]), lit(cutoff))
            & col("user_id").isNotNull()
        )
        .groupBy(*_USER_KEY, "event_date")
        .agg(count_distinct("module").alias("n_modules"))
    )
    is_history = col("event_date") < col("cutoff")
    age_days = when(is_history, datediff("cutoff", "event_date"))
    return (
        user_days.withColumn("cutoff", explode(lit(cutoffs)))
        .filter(_in_history_or_horizon(col("cutoff"), col("cutoff")))
        .groupBy(*_USER_KEY, "cutoff")
        .agg(
            F.min(age_days).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            *(count_if(age_days <= n).alias(f"days_{n}") for n in (7, 30, 90)),
            F.max(when(is_history, col("n_modules"))).alias("most_modules"),
            bool_and(is_history).alias("lapsed"),
        )
        .dropna(subset="days_idle")
    )


def _in_history_or_horizon(first_cutoff: Column, last_cutoff: Column) -> Column:
    """Check whether an event falls in the history or horizon window of any cutoff in the range."""
    return in_date_range(
        date_sub(first_cutoff, HISTORY_DAYS), date_add(last_cutoff, HORIZON_DAYS)
    )


def _fit_churn_probability(train_df: DataFrame) -> Column:
    """Return the fitted model as a Column, or the smoothed base rate if either class is absent."""
    n_examples, n_churned = train_df.agg(count("*"), count_if("lapsed")).first()
    if n_churned in (0, n_examples):
        return lit((n_churned + 1) / (n_examples + 2))
    feature_cols = [col("days_idle").cast("double"), *map(log1p, _FEATURES)]
    labelled = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / n_examples, maxIter=30, tol=1e-5).fit(
        labelled
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
