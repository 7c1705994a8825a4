"""Churn risk prediction for active listeners.

Training examples come from historical cutoffs whose labels are already known at the prediction cutoff, which avoids
data leakage. A logistic regression is fitted on them and scores the listeners active at the prediction cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    transform,
    try_divide,
    when,
)

from starmart.functions.numbers import total
from starmart.operators.plays import PAID
from starmart.sources.scratch import materialize

# Days between training cutoffs, which run from the latest one with known labels back to the start of the log.
CUTOFF_STEP_DAYS = 7


def _cutoff_offsets(active_days: int, horizon_days: int) -> Column:
    """Return the cutoffs whose features or label a day's plays may affect, as days before the prediction cutoff."""
    first_step = greatest(
        floor((col("days_ago") - active_days - horizon_days) / CUTOFF_STEP_DAYS), lit(0)
    )
    steps = sequence(first_step, floor(col("days_ago") / CUTOFF_STEP_DAYS))
    return array_prepend(
        transform(
            steps, lambda step: (horizon_days + step * CUTOFF_STEP_DAYS).cast("int")
        ),
        0,
    )


def snapshots(
    plays_df: DataFrame, cutoff: date, active_days: int, horizon_days: int
) -> DataFrame:
    """Build features and labels for the listeners active at each snapshot, taken `shift` days before `cutoff`."""
    daily_plays = (
        plays_df.withColumn("days_ago", datediff(lit(cutoff), "play_date"))
        .filter(col("days_ago") >= 1)
        .groupBy("user_id", "days_ago")
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == PAID).alias("paid_plays"),
        )
    )
    age_days = col("days_ago") - col("shift")
    is_recent = age_days.between(1, active_days)
    recent_plays = total(when(is_recent, col("plays")))
    idle_days = F.min(when(is_recent, age_days))
    features = array(
        idle_days,
        log(idle_days),
        log1p(recent_plays),
        log1p(count_if(is_recent)),
        log1p(count_if(age_days.between(1, 7))),
        try_divide(total(when(is_recent, col("paid_plays"))), recent_plays),
    )
    has_churned = count_if(age_days.between(1 - horizon_days, 0)) == 0
    return (
        daily_plays.withColumn(
            "shift", explode(_cutoff_offsets(active_days, horizon_days))
        )
        .groupBy("user_id", "shift")
        .agg(
            features.alias("features"),
            has_churned.cast("double").alias("label"),
            recent_plays.alias("recent_plays"),
        )
        .filter(col("recent_plays") > 0)
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as an expression over `features`.

    Falls back to the Laplace-smoothed base rate unless both classes are present.
    """
    num_examples, num_churned = examples.agg(count("*"), total("label")).first()
    if not 0 < num_churned < num_examples:
        return lit((num_churned + 1) / (num_examples + 2))
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(training_df)
    # Floating-point sums vary slightly with partitioning, so round the weights to keep scores reproducible.
    terms = (
        col("features")[index] * round(float(weight), 5)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 5)))))


def predict_churn_risk(
    plays_df: DataFrame, cutoff: date, active_days: int = 28, horizon_days: int = 21
) -> DataFrame:
    """Predict each active listener's `risk` of having no plays in the `horizon_days` starting at `cutoff`.

    A listener is active if they have a play in the `active_days` before the cutoff. Predictions use only plays before
    the cutoff. `lapsed` is the observed outcome, based on as much of the horizon as the data covers.
    """
    examples = materialize(
        snapshots(plays_df, cutoff, active_days, horizon_days), "snapshots"
    )
    risk = _fit_churn_model(examples.filter(col("shift") > 0))
    in_horizon = datediff("play_date", lit(cutoff)).between(0, horizon_days - 1)
    retained_users = (
        plays_df.filter(in_horizon)
        .select("user_id")
        .distinct()
        .withColumn("returned", lit(True))
    )
    return (
        examples.filter(col("shift") == 0)
        .join(retained_users, "user_id", "left")
        .select("user_id", col("returned").isNull().alias("lapsed"), risk.alias("risk"))
    )
