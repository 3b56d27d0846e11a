"""Entry points for training and applying each model on the raw tables in a source folder."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.measures import IS_CANCELLED
from staylake.learning import cancellations, forecast, prices
from staylake.learning.fair_ratings import adjusted_ratings
from staylake.learning.rating_weights import fit_sub_rating_weights
from staylake.learning.segments import host_segments
from staylake.learning.shelf import ModelRegistry
from staylake.models.catalog import ModelCatalog, read_deduplicated_hosts, read_models
from staylake.models.revenue import LOCATION_COLUMNS
from staylake.models.staging import read_latest
from staylake.operators.latest import latest
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS, RATINGS, REVIEWS
from staylake.session import run_concurrently
from staylake.sources.folders import Scratch, stored
from staylake.sources.warehouse import Warehouse, store

NEW_BOOKINGS_FROM = date(2024, 9, 1)
NEW_LISTINGS_FROM = date(2024, 7, 1)
BACKTEST_FROM = date(2024, 9, 1)


def adjust_listing_ratings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Adjust each listing's rating for reviewer bias and write the result to the gold layer."""
    reviews = read_latest(
        spark, source, REVIEWS, ["listing_id", "reviewer_id", "rating"]
    )
    with Scratch(spark) as scratch:
        ratings = adjusted_ratings(reviews, scratch)
        return store("adjusted_ratings", ratings, warehouse=warehouse, layer="gold")


def fit_rating_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the weight of each sub-rating in the overall rating."""
    return fit_sub_rating_weights(read_latest(spark, source, REVIEWS, RATINGS))


def predict_cancellations(
    spark: SparkSession,
    source: str,
    new_from: date = NEW_BOOKINGS_FROM,
    warehouse: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Train and save a model on bookings created before ``new_from``; score those created since.

    If ``refit`` is False, skip training and use the latest model in the warehouse.
    """
    target = Warehouse.at(spark, warehouse)
    registry = ModelRegistry(spark, target.model_folder("cancellations"))
    inputs = (
        read_latest(spark, source, entity) for entity in (BOOKINGS, LISTINGS, HOSTS)
    )
    features = cancellations.build_booking_features(*inputs)
    if refit:
        features = target.table("booking_features").replace(features)
        model = registry.save(
            cancellations.train(features.filter(F.col("created_at") < new_from))
        )
    else:
        model = registry.load()
    return cancellations.score(model, features.filter(F.col("created_at") >= new_from))


def suggest_listing_prices(
    spark: SparkSession,
    source: str,
    new_from: date = NEW_LISTINGS_FROM,
    warehouse: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Train and save a model on listings created before ``new_from``; price those created since.

    If ``refit`` is False, skip training and use the latest model in the warehouse.
    """
    registry = ModelRegistry(
        spark, Warehouse.at(spark, warehouse).model_folder("prices")
    )
    listings = read_latest(spark, source, LISTINGS)
    is_new = (F.col("created_at") >= new_from).eqNullSafe(True)
    model = (
        registry.save(prices.train(listings.filter(~is_new)))
        if refit
        else registry.load()
    )
    return prices.suggest_prices(model, listings.filter(is_new))


def segment_hosts(
    spark: SparkSession, source: str, n_segments: int = 5, warehouse: str | None = None
) -> DataFrame:
    """Cluster active hosts into segments and write the assignments to the gold layer."""
    with Scratch(spark) as scratch:
        assignments = host_segments(
            read_deduplicated_hosts(spark, source), scratch, n_segments
        )
        return store("host_segments", assignments, warehouse=warehouse, layer="gold")


def forecast_city_revenue(
    spark: SparkSession, source: str, months: int = 3, last_month: date | None = None
) -> DataFrame:
    """Forecast revenue and cancellation rate per city for the months after ``last_month``.

    ``last_month`` defaults to the last full month with significant booking volume.
    """
    models = read_models(spark, source)
    last_month = last_month or forecast.find_last_full_month(models["raw_bookings"])
    return _run_forecast(models, last_month and last_month.replace(day=1), months)


def backtest_city_forecast(
    spark: SparkSession, source: str, first_month: date = BACKTEST_FROM, months: int = 3
) -> DataFrame:
    """Forecast past months using only rows ingested before them, and measure the error."""
    cutoff = first_month.replace(day=1)
    last_month = (cutoff - timedelta(days=1)).replace(day=1)
    predictions = _run_forecast(read_models(spark, source, cutoff), last_month, months)
    actuals = _materialize_monthly_listing_revenue(read_models(spark, source))
    return forecast.evaluate_forecast(predictions, actuals, last_month, months)


def _run_forecast(
    models: ModelCatalog, last_month: date | None, months: int
) -> DataFrame:
    staged_bookings = models["stg_bookings"]
    history, shares, cancelled_shares = run_concurrently(
        staged_bookings.sparkSession,
        partial(_materialize_monthly_listing_revenue, models),
        partial(forecast.known_shares, staged_bookings, last_month, months),
        partial(
            forecast.known_shares,
            staged_bookings.filter(IS_CANCELLED),
            last_month,
            months,
        ),
    )
    return forecast.forecast_by_city(
        history, last_month, months, shares, cancelled_shares
    )


def _materialize_monthly_listing_revenue(models: ModelCatalog) -> DataFrame:
    columns = ["listing_id", "check_in", "total_price_usd", "booking_status"]
    bookings = latest(models["stg_bookings"], "booking_id", columns)
    listings = latest(models["stg_listings"], "listing_id", LOCATION_COLUMNS)
    return stored(forecast.aggregate_monthly_listing_revenue(bookings, listings))
