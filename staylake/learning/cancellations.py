"""Predict cancellation probability from features available at booking time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.operators.frames import create_small_df, union_all
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch

_NUM_HASHED_FEATURES = 1 << 12

# Numeric features are centred on a typical value, which implicitly imputes that value for nulls.
# They are also rounded to limit the number of distinct feature combinations.
_FEATURES = {
    "lead": "round(ln((datediff(check_in, created_at) + 1) / 15), 1)",
    "length": "round(ln(double(nights) / 2), 1)",
    "responsiveness": (
        "IF(response_rate BETWEEN 0 AND 100, round((double(response_rate) - 90) / 5), NULL)"
    ),
    "payment": "payment_method",
    "room": "lower(room_type)",
    "superhost": "is_superhost",
}
_LABEL_EXPR = (
    "CASE booking_status WHEN 'cancelled' THEN true WHEN 'completed' THEN false END"
)


def build_booking_features(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Build each booking's features and ``was_cancelled`` label.

    The label is null until the booking is cancelled or completed. Inputs must have unique IDs.
    """
    with_room_type_df = lookup(
        bookings, listings.select("listing_id", "room_type"), "listing_id"
    )
    enriched_df = lookup(
        with_room_type_df,
        hosts.select("host_id", "is_superhost", "response_rate"),
        "host_id",
    )
    return enriched_df.select(
        "booking_id",
        "created_at",
        *aliased_columns(was_cancelled=_LABEL_EXPR, **_FEATURES)
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labelled examples.

    Identical examples are aggregated into weighted rows, so the optimiser only iterates over
    distinct ones. A prior of one example per class keeps the fit finite even with no training data.
    """
    feature_cols = list(_FEATURES)
    label_cols = aliased_columns(label="double(was_cancelled)")
    weighted_df = (
        features_df.filter("was_cancelled IS NOT NULL")
        .groupBy(*label_cols, *feature_cols)
        .count()
    )
    prior_df = create_small_df(
        features_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    with Scratch(features_df.sparkSession) as scratch:
        return Pipeline(stages=[hasher, regression]).fit(
            scratch.keep(union_all([weighted_df, prior_df]))
        )


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict each booking's ``cancel_probability``. Null and unseen feature values have no effect."""
    probability_col = vector_to_array(F.col("probability"))[1].alias(
        "cancel_probability"
    )
    return model.transform(features_df).select(
        "booking_id", "was_cancelled", probability_col
    )
