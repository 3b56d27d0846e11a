"""Validate fitted models against dense NumPy solutions or by accuracy on held-out data."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from staylake.learning import cancellations, prices, queries
from staylake.learning.forecast import (
    evaluate_forecast,
    forecast_by_city,
    known_shares,
    aggregate_monthly_listing_revenue,
    forecast_market_revenue,
    forecast_market_with_pickup,
)
from staylake.learning.rating_weights import fit_sub_rating_weights
from staylake.learning.segments import host_segments
from staylake.models.staging import read_latest, stage_bookings
from staylake.operators.frames import create_small_df
from staylake.schemas import BOOKINGS, HOSTS, LISTINGS, RATINGS, SUB_RATINGS
from staylake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, latest_records, get_reference_records
from tests.datasets import make_raw_row, make_raw_df, read_table, write_source


def get_reviews_with_valid_ratings(source: str, rating_columns) -> list[dict]:
    reviews = latest_records(
        get_reference_records(source, "review_deliveries")
    ).values()
    return [
        row
        for row in reviews
        if all(1 <= (row[name] or 0) <= 5 for name in rating_columns)
    ]


def test_adjusted_ratings_match_dense_solution(spark, source):
    id_columns = ("listing_id", "reviewer_id")
    reviews = pd.DataFrame(
        get_reviews_with_valid_ratings(source, ["rating"]),
        columns=[*id_columns, "rating"],
    )
    reviews = reviews.dropna().astype({"rating": float})
    rows = queries.adjust_listing_ratings(spark, source).collect()
    assert len(rows) == reviews.listing_id.nunique()

    listing_idx, listings = pd.factorize(reviews.listing_id)
    guest_idx, guests = pd.factorize(reviews.reviewer_id)
    size = len(listings) + len(guests)
    mean = reviews.rating.mean()
    matrix, rhs = 2 * np.eye(size), np.zeros(size)
    for row_idx in (listing_idx, guest_idx + len(listings)):
        np.add.at(rhs, row_idx, reviews.rating.to_numpy() - mean)
        for col_idx in (listing_idx, guest_idx + len(listings)):
            np.add.at(matrix, (row_idx, col_idx), 1)
    offsets = dict(zip(listings, np.linalg.solve(matrix, rhs)))
    for row in rows:
        ratings = reviews.rating[reviews.listing_id == row.listing_id]
        assert (row.reviews, row.plain_rating) == (
            len(ratings),
            pytest.approx(ratings.mean()),
        )
        assert row.adjusted_rating == pytest.approx(
            mean + offsets[row.listing_id], abs=5e-4
        )


@pytest.mark.parametrize("source", ["sample", "awkward"], indirect=True)
def test_rating_weights_match_least_squares(spark, source):
    reviews = pd.DataFrame(get_reviews_with_valid_ratings(source, RATINGS))[
        list(RATINGS)
    ].astype(float)
    design = reviews[list(SUB_RATINGS)].assign(intercept=1.0)
    weights, (squared_error,), *_ = np.linalg.lstsq(design, reviews.rating)
    r_squared = 1 - squared_error / (len(reviews) * reviews.rating.var(ddof=0))
    expected = [
        (term, weight, len(reviews), r_squared) for term, weight in zip(design, weights)
    ]
    assert_same_rows(queries.fit_rating_drivers(spark, source), expected)


def test_rating_weights_handle_degenerate_input(spark):
    def fit(*reviews):
        schema = ", ".join(f"{name} int" for name in RATINGS)
        return fit_sub_rating_weights(create_small_df(spark, reviews, schema)).collect()

    assert fit() == []
    constant = fit((4, 1, 2, 3, 4), (4, 5, 5, 5, 5))
    assert [row[1:] for row in constant] == [(4, 2, None), *[(0, 2, None)] * 4]
    collinear = fit(*[(stars,) * 5 for stars in (1, 2, 5)])
    assert [row.coefficient for row in collinear] == pytest.approx(
        [0, 0.25, 0.25, 0.25, 0.25]
    )
    assert collinear[0].r_squared == pytest.approx(1)


def test_cancellation_model_auc_and_calibration_on_holdout(spark, sample):
    scored = queries.predict_cancellations(spark, sample).toPandas().dropna()
    cancelled = scored.was_cancelled.astype(bool)
    mean_rank = scored.cancel_probability.rank()[cancelled].mean()
    auc = (mean_rank - (cancelled.sum() + 1) / 2) / (~cancelled).sum()
    assert len(scored) > 1000
    assert auc >= 0.67
    assert scored.cancel_probability.mean() == pytest.approx(cancelled.mean(), abs=0.05)


@pytest.mark.parametrize("new_from", [date(2024, 9, 1), date(2000, 1, 1)])
def test_cancellation_model_scores_every_new_booking(spark, awkward, new_from):
    labels = {"cancelled": True, "completed": False}
    expected = [
        (row["booking_id"], labels.get(row["booking_status"]))
        for row in get_reference_records(awkward, "latest_bookings")
        if (row["created_at"] or date.min) >= new_from
    ]
    rows = queries.predict_cancellations(spark, awkward, new_from).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 < row.cancel_probability < 1 for row in rows)


def test_suggested_prices_beat_geometric_mean_baseline(spark, sample):
    listings = latest_records(
        get_reference_records(sample, "listing_deliveries")
    ).values()
    train_rows = [
        row
        for row in listings
        if (row["created_at"] or date.min) < queries.NEW_LISTINGS_FROM
    ]
    train_prices = [
        float(row["price_usd"]) for row in train_rows if (row["price_usd"] or 0) > 0
    ]
    baseline = np.mean(np.log(train_prices))
    rows = queries.suggest_listing_prices(spark, sample).collect()
    assert len(rows) == len(listings) - len(train_rows)
    actual, suggested = np.log(
        np.array([row[1:] for row in rows if (row[1] or 0) > 0], float)
    ).T
    assert np.linalg.norm(suggested - actual) <= 0.7 * np.linalg.norm(baseline - actual)


@pytest.mark.parametrize("condition", ["true", "false", "price_usd = 100"])
def test_saved_price_model_scores_every_listing(spark, awkward, warehouse, condition):
    listings_df = read_latest(spark, awkward, LISTINGS)
    prices.train(listings_df.where(condition)).save(warehouse.model_folder("prices"))
    rows = prices.suggest_prices(
        PipelineModel.load(warehouse.model_folder("prices")), listings_df
    ).collect()
    assert len(rows) == listings_df.count()
    assert all(0 < row.suggested_price_usd < np.inf for row in rows)


@pytest.mark.parametrize(
    "query, module",
    [
        (queries.predict_cancellations, cancellations),
        (queries.suggest_listing_prices, prices),
    ],
)
def test_refitted_model_can_be_reused_without_retraining(
    spark, awkward, warehouse, monkeypatch, query, module
):
    with pytest.raises(FileNotFoundError):
        query(spark, awkward, warehouse=warehouse.root, refit=False)
    query(spark, awkward, date(2000, 1, 1), warehouse.root)
    refitted_df = query(spark, awkward, warehouse=warehouse.root)
    monkeypatch.delattr(module, "train")
    assert_same_rows(
        query(spark, awkward, warehouse=warehouse.root, refit=False), refitted_df
    )


def test_cancellation_scores_match_after_save_and_load(spark, awkward, warehouse):
    inputs = (
        read_latest(spark, awkward, entity) for entity in (BOOKINGS, LISTINGS, HOSTS)
    )
    features_df = cancellations.build_booking_features(*inputs)
    model = cancellations.train(features_df)
    model.save(warehouse.model_folder("cancellations"))
    loaded = PipelineModel.load(warehouse.model_folder("cancellations"))
    assert_same_rows(
        cancellations.score(loaded, features_df),
        cancellations.score(model, features_df),
    )


@pytest.mark.parametrize("source", ["sample", "awkward"], indirect=True)
def test_segments_have_low_within_cluster_variance(spark, source):
    feature_columns = [
        "total_bookings",
        "cancellation_rate_pct",
        "avg_rating",
        "response_rate",
    ]
    hosts = pd.DataFrame(
        get_reference_records(source, "elt_deduplicated_run")
    ).set_index("host_id")
    hosts = (
        hosts[feature_columns]
        .astype(float)
        .dropna()
        .query("total_bookings > 0 and avg_rating > 0")
    )
    hosts = hosts.assign(total_bookings=np.log1p(hosts.total_bookings))
    points = (hosts - hosts.mean()) / hosts.std(ddof=0)

    actual = queries.segment_hosts(spark, source).toPandas().set_index("host_id")

    assert sorted(actual.index) == sorted(points.index)
    assert set(actual.segment) == set(range(5))
    assert actual.segment_size.equals(actual.segment.map(actual.segment.value_counts()))
    labels = actual.segment[points.index].to_numpy()
    centroids = points.groupby(labels).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        distances[range(len(labels)), labels].sum()
        <= 0.6 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, scratch, kinds):
    cluster_sizes = [500, 1, 1, 2, 3][:kinds]
    hosts = [
        (f"H{cluster}-{i}", 10**cluster, 0, 4, 90)
        for cluster in range(kinds)
        for i in range(cluster_sizes[cluster])
    ]
    feature_schema = "total_bookings int, cancellation_rate_pct int, avg_rating int, response_rate int"
    rows = host_segments(
        create_small_df(spark, hosts, f"host_id string, {feature_schema}"), scratch
    ).collect()
    assert sorted(Counter(row.segment for row in rows).values()) == sorted(
        cluster_sizes
    )


@pytest.fixture(scope="module")
def forecast_errors(spark, sample) -> Counter:
    """Sum absolute errors over six origin months for the forecast and a last-value baseline."""
    inputs = (read_latest(spark, sample, entity) for entity in (BOOKINGS, LISTINGS))
    history_df = (
        Warehouse.fresh(spark)
        .table("history")
        .replace(aggregate_monthly_listing_revenue(*inputs))
    )
    revenue = Counter()
    bookings = Counter()
    cancelled = Counter()
    errors = Counter()
    for row in history_df.collect():
        key = row.city, row.country, f"{row.month:%Y-%m}"
        revenue[key] += float(row.earned or 0)
        bookings[key] += row.bookings
        cancelled[key] += row.cancelled
    for month in range(4, 10):
        origin = date(2024, month, 1)
        for row in forecast_by_city(
            history_df.where(history_df.month <= origin), origin, 3
        ).collect():
            target_key, origin_key = row[:3], (row.city, row.country, f"{origin:%Y-%m}")
            errors["revenue"] += abs(
                float(row.forecast_revenue_usd) - revenue[target_key]
            )
            errors["naive revenue"] += abs(revenue[origin_key] - revenue[target_key])
            if bookings[target_key] and bookings[origin_key]:
                actual, naive = (
                    cancelled[key] / bookings[key] for key in (target_key, origin_key)
                )
                errors["rate"] += abs(
                    float(row.forecast_cancellation_rate_pct) / 100 - actual
                )
                errors["naive rate"] += abs(naive - actual)
    return errors


def test_forecast_beats_naive_baseline(forecast_errors):
    assert forecast_errors["revenue"] < forecast_errors["naive revenue"]
    assert forecast_errors["rate"] < 0.9 * forecast_errors["naive rate"]


@pytest.mark.xfail(strict=True, reason="A goal not met: the margin is about a tenth.")
def test_revenue_forecast_beats_naive_baseline_by_20_percent(forecast_errors):
    assert forecast_errors["revenue"] < 0.8 * forecast_errors["naive revenue"]


def test_forecast_is_at_least_booked_revenue(spark, source):
    forecast_df = queries.forecast_city_revenue(spark, source)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in forecast_df.inputFiles()
    )
    rows = forecast_df.collect()
    assert set(Counter(row[:2] for row in rows).values()) <= {3}
    for row in rows:
        assert row.forecast_month == f"2025-0{row.months_ahead}"
        assert row.forecast_revenue_usd >= max(row.booked_revenue_usd, 0)
        assert 0 <= row.forecast_cancellation_rate_pct <= 100


def test_forecast_ignores_outlier_arrival_date(spark, sample, tmp_path):
    tables = {
        name: read_table(sample, name) for name in ("raw_bookings", "raw_listings")
    }
    tables["raw_bookings"].append(
        make_raw_row("2025-09-15", booking_id="stray", listing_id="LST-001")
    )
    expected_df = queries.forecast_city_revenue(spark, sample)
    assert_same_rows(
        queries.forecast_city_revenue(spark, write_source(tmp_path, tables)),
        expected_df,
    )
    rates = (
        expected_df.groupBy("months_ahead")
        .avg("forecast_cancellation_rate_pct")
        .collect()
    )
    assert len({rate for _, rate in rates}) == 3


def test_forecast_beats_naive_baseline_on_archived_bookings(spark, sample, tmp_path):
    backdated_arrival = {"arrived_at": datetime(2021, 1, 1)}
    listings = [row | backdated_arrival for row in read_table(sample, "raw_listings")]
    tables = {
        "raw_bookings": read_table(sample, "booking_archive"),
        "raw_listings": listings,
    }
    source = write_source(tmp_path, tables)
    origins = (date(2023, month, 1) for month in (3, 6, 9))
    backtests = (
        queries.backtest_city_forecast(spark, source, origin) for origin in origins
    )
    months = [row for backtest in backtests for row in backtest.collect()]
    error, naive_error = np.mean(
        [(row.error_pct, row.naive_error_pct) for row in months], axis=0
    )
    assert error < naive_error and error < 50


def test_market_forecast_applies_prior_year_seasonality():
    revenue = {-12: 50, -11: 100, -10: 25, 0: 80}
    assert forecast_market_revenue(revenue, {-1: 5, 0: 10}, 2) == pytest.approx(
        [160, 40]
    )


def test_market_forecast_uses_damped_trend_for_short_history():
    assert forecast_market_revenue({0: 100}, {-1: 9, 0: 10}, 2) == pytest.approx(
        [107, 111.9]
    )
    assert forecast_market_revenue({0: 80}, {0: 10}, 2) == [80, 80]


def test_pickup_scales_up_incomplete_month_and_blends_with_trend():
    revenue = {0: 80}
    bookings = {-1: 10, 0: 8, 1: 3, 2: 1}
    forecast = forecast_market_with_pickup(
        revenue, bookings, 2, shares={0: 0.8, 1: 0.15}
    )
    assert forecast == pytest.approx([0.75 * 200 + 0.25 * 100, 100])


def test_known_shares_use_first_arrival_per_booking(spark):
    arrivals = [
        ("early", "2024-02-20", "2024-01-10"),
        ("early", "2024-02-20", "2024-02-25"),
        ("on time", "2024-02-01", "2024-02-29"),
        ("first month", "2024-01-05", "2024-01-08"),
        ("late", "2024-01-31", "2024-02-02"),
        ("unfinished month", "2024-03-30", "2024-01-02"),
    ]
    rows = [
        make_raw_row(
            arrival_date, booking_id=booking_id, listing_id="L", check_in=check_in
        )
        for booking_id, check_in, arrival_date in arrivals
    ]
    staged_df = stage_bookings(make_raw_df(spark, BOOKINGS, *rows))
    assert known_shares(staged_df, date(2024, 3, 1), 2) == {0: 0.75, 1: 0.5}


def test_forecast_errors_do_not_cancel_across_cities(spark):
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    key_schema = "city string, country string"
    forecasts = [("A", None, 1, 70), ("B", None, 1, 30)]
    actuals = [("A", None, may, 10), ("A", None, june, 50), ("C", None, june, 50)]
    forecast_df = create_small_df(
        spark, forecasts, f"{key_schema}, months_ahead int, forecast_revenue_usd int"
    )
    actuals_df = create_small_df(
        spark, actuals, f"{key_schema}, month date, earned int"
    )
    assert_same_rows(
        evaluate_forecast(forecast_df, actuals_df, may, 1), [(1, 100, 100, 100.0, 90.0)]
    )


def test_point_in_time_forecast_beats_naive_baseline(spark, sample):
    months = queries.backtest_city_forecast(spark, sample).collect()
    assert sorted(row.months_ahead for row in months) == [1, 2, 3]
    assert sum(row.error_pct for row in months) < sum(
        row.naive_error_pct for row in months
    )


def test_backtest_reports_actual_revenue(spark, source):
    revenue_by_month = Counter()
    for market in get_reference_records(source, "stream_revenue_mart"):
        revenue_by_month[market["booking_month"]] += market["total_revenue_usd"] or 0
    months = queries.backtest_city_forecast(
        spark, source, date(2024, 6, 1), 2
    ).collect()
    assert bool(months) == bool(revenue_by_month)
    for row in months:
        assert (
            row.actual_revenue_usd == revenue_by_month[f"2024-0{5 + row.months_ahead}"]
        )
