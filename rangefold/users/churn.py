"""Predict user churn (unregistration) from sign-up attributes and first-day views."""

from __future__ import annotations

from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rangefold.functions.buckets import to_utc_ntz
from rangefold.operators.joins import salted_join
from rangefold.scratch import materialize, settled
from rangefold.sources.tables import read_table
from rangefold.users.status import replay_user_events, parse_user_events

# Regularization strength, expressed as an equivalent number of training users.
PRIOR_USERS = 20.0
MAX_LOG_ODDS = 15.0


def signups(events: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per created user: `source`, `created_at`, first-day `views` and the label."""
    users = materialize(
        replay_user_events(
            parse_user_events(events, "source"), "source", "created_at"
        ).selectExpr(
            "id AS user_id",
            "source",
            "created_at",
            "status = 'unregistered' AS unregistered",
        )
    )
    user_views = views.dropna(subset=["user_id"]).withColumn(
        "viewed_at", to_utc_ntz("event_time")
    )
    first_day_views = (
        salted_join(
            user_views, users.select("user_id", "created_at"), ["user_id"], ["event_id"]
        )
        .filter(
            "viewed_at >= created_at AND viewed_at < created_at + INTERVAL 24 HOURS"
        )
        .groupBy("user_id")
        .agg(count("*").alias("views"))
    )
    return users.join(first_day_views, "user_id", "left").fillna({"views": 0})


def _with_source_log_odds(users: DataFrame) -> DataFrame:
    """Target-encode `source` as smoothed training-set log odds; null is its own category."""
    keyed = users.withColumn("origin", struct("source"))
    source_log_odds = keyed.groupBy("origin").agg(
        expr("ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1)) AS source_odds")
    )
    return salted_join(keyed, source_log_odds, ["origin"], spread_by=["user_id"]).drop(
        "origin"
    )


def _build_features(reference_day: int) -> dict[str, Column]:
    features = {
        "view_level": "ln(1 + views)",
        "never_viewed": "double(views = 0)",
        "time_to_leave": f"ln(1 + greatest({reference_day} - unix_date(date(created_at)), 0))",
        "weekend": "double(weekday(created_at) >= 5)",
        "hour_sine": "sin(hour(created_at) * pi() / 12)",
        "hour_cosine": "cos(hour(created_at) * pi() / 12)",
    }
    return {name: expr(sql_expr) for name, sql_expr in features.items()}


def _drop_constant_features(
    train_df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Drop the features that are constant in the training set.

    They are collinear with the intercept, and their rounding noise destabilizes the solver.
    """
    has_variance = train_df.select(
        *(F.min(feature) < F.max(feature) for feature in features.values())
    ).first()
    return dict(compress(features.items(), has_variance))


def _fit_correction(train_df: DataFrame) -> Column:
    """Fit a logistic regression with the source log odds as its offset.

    Returns the linear predictor without the offset, or zero if a class is missing or all features
    are constant. Regularization is stronger for smaller training sets.
    """
    num_users, num_churned, reference_day = train_df.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        "percentile_approx(unix_date(date(created_at)), 0.99)",
    ).collect()[0]
    if num_churned in (0, num_users) or not (
        features := _drop_constant_features(train_df, _build_features(reference_day))
    ):
        return lit(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="source_odds",
        regParam=PRIOR_USERS / num_users,
        tol=1e-3,
    )
    model = regression.fit(assembler.transform(train_df.withColumns(features)))
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(features.values(), weights))
    return sum(terms, lit(model.intercept))


def score(users: DataFrame, held_out: Column) -> DataFrame:
    """Predict a churn `probability` for every `signups` row, training on those not held out."""
    label = when(~held_out, col("unregistered").cast("double"))
    users = materialize(
        _with_source_log_odds(
            materialize(users.withColumns({"held_out": held_out, "label": label}))
        )
    )
    log_odds = col("source_odds") + _fit_correction(users.filter("NOT held_out"))
    clipped = least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS))
    probability = (1 / (1 + exp(-clipped))).alias("probability")
    return users.select("user_id", "held_out", "unregistered", probability)


@settled
def predict_unregistration(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict each user's churn probability, holding out one in `hold_out_every` for testing."""
    events = read_table(spark, data_dir, "domain_events")
    users = signups(events, read_table(spark, data_dir, "view_events"))
    return score(users, held_out=col("user_id") % hold_out_every == 0)
