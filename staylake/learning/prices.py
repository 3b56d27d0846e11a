"""Suggest a nightly price from a listing's location, room type, rating and minimum stay."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from staylake.functions.sql import aliased_columns
from staylake.operators.frames import create_small_df, union_all
from staylake.sources.folders import Scratch

# Default suggestion when no listing has a price to train on.
FALLBACK_PRICE_USD = 100.0

# Prior weight, in listings, for shrinking coefficients towards 0. Limits overfitting to rare locations.
_PRIOR_LISTINGS = 2.0
_NUM_HASHED_FEATURES = 1 << 16

# Numeric features are centred on a typical value, which implicitly imputes that value for nulls.
_FEATURES = {
    "in_country": "lower(concat_ws('/', country))",
    "in_city": "lower(concat_ws('/', country, city))",
    "in_neighbourhood": "lower(concat_ws('/', country, city, neighbourhood))",
    "room": "lower(coalesce(room_type, ''))",
    "stars": "IF(rating BETWEEN 1 AND 5, double(rating) - 4.5, NULL)",
    "shortest_stay": "IF(min_nights BETWEEN 1 AND 365, ln(min_nights), NULL)",
}


def train(listings: DataFrame) -> PipelineModel:
    """Fit a ridge regression to the log of positive prices, so feature effects are multiplicative."""
    spark = listings.sparkSession
    labelled_df = listings.filter("price_usd > 0").select(
        aliased_columns(label="ln(price_usd)", **_FEATURES)
    )
    hasher = FeatureHasher(inputCols=[*_FEATURES], outputCol="features")
    with Scratch(spark) as scratch:
        training_df = scratch.keep(labelled_df)
        row_count, label_stddev = training_df.selectExpr(
            "count(*)", "stddev_pop(label)"
        ).first()
        if row_count == 0:
            fallback_df = create_small_df(
                spark, [(math.log(FALLBACK_PRICE_USD),)], "label double"
            )
            training_df = union_all([training_df, fallback_df])
        # Spark applies the penalty to the mean loss and divides it by the label standard deviation.
        reg_param = _PRIOR_LISTINGS * label_stddev / row_count if row_count else 0.0
        ridge = LinearRegression(
            regParam=reg_param, standardization=False, solver="l-bfgs", tol=1e-4
        )
        return Pipeline(
            stages=[hasher.setNumFeatures(_NUM_HASHED_FEATURES), ridge]
        ).fit(training_df)


def suggest_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Return each listing's current and suggested price.

    Unseen locations fall back to the enclosing city or country.
    """
    scored_df = model.transform(
        listings.select("listing_id", "price_usd", *aliased_columns(**_FEATURES))
    )
    return scored_df.selectExpr(
        "listing_id", "price_usd", "exp(prediction) AS suggested_price_usd"
    )
