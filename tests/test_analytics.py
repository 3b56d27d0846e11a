"""Check approximate aggregates and components against exact Python results, and report ordering."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from staylake.analytics import queries
from staylake.audits.queries import approx_bronze_profile
from staylake.history.queries import report_price_history
from staylake.operators.components import connected_components
from staylake.operators.frames import create_small_df
from staylake.schemas import ENTITIES
from tests.compare import assert_same_rows, latest_records, get_reference_records
from tests.datasets import read_table


def assert_estimate_within_tolerance(estimate: int, values: list) -> None:
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= 0.03 * exact


def find_connected_components(nodes, links) -> dict:
    """Map each node to the smallest node in its connected component by merging linked sets."""
    components = {node: {node} for node in nodes}
    for members in links:
        merged = set().union(*(components[member] for member in members))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_host_activity(spark, source):
    by_host = defaultdict(list)
    for booking in get_reference_records(source, "stg_bookings"):
        by_host[booking["host_id"]].append(booking)
    rows = queries.approx_active_listings(spark, source).collect()
    assert Counter(row.host_id for row in rows) == Counter(by_host.keys() - {None})
    for row in rows:
        assert row.booking_rows == len(by_host[row.host_id])
        assert_estimate_within_tolerance(
            row.active_listings,
            [booking["listing_id"] for booking in by_host[row.host_id]],
        )
        assert_estimate_within_tolerance(
            row.guests, [booking["guest_id"] for booking in by_host[row.host_id]]
        )


def test_guest_reach(spark, source):
    listings = latest_records(get_reference_records(source, "listing_deliveries"))
    guests = defaultdict(list)
    for booking in get_reference_records(source, "stg_bookings"):
        if (
            booking["guest_id"] is not None
            and booking["check_in"]
            and booking["listing_id"] in listings
        ):
            city = listings[booking["listing_id"]]["city"]
            month = f"{booking['check_in']:%Y-%m}"
            guests["city_month", city, month].append(booking["guest_id"])
            guests["city", city, None].append(booking["guest_id"])
            guests["month", None, month].append(booking["guest_id"])
            guests["all", None, None].append(booking["guest_id"])
    rows = queries.approx_guest_reach(spark, source).collect()
    assert Counter(row[:3] for row in rows) == Counter(guests.keys())
    for row in rows:
        assert row.booking_rows == len(guests[row[:3]])
        assert_estimate_within_tolerance(row.guests, guests[row[:3]])


def test_value_quantiles(spark, source):
    listings = latest_records(get_reference_records(source, "listing_deliveries"))
    amounts = defaultdict(list)
    for booking in get_reference_records(source, "latest_bookings"):
        listing = listings.get(booking["listing_id"])
        amount = booking["total_price_usd"]
        if (
            listing
            and amount is not None
            and booking["booking_status"] not in (None, "cancelled")
        ):
            amounts[listing["city"], listing["room_type"]].append(amount)
    rows = queries.approx_booking_value_quantiles(spark, source).collect()
    assert Counter(row[:2] for row in rows) == Counter(amounts.keys())
    for row in rows:
        values = sorted(amounts[row[:2]])
        assert row.bookings == len(values)
        assert row.p50_usd <= row.p90_usd <= row.p99_usd
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values)


def test_bronze_profile(spark, source):
    profiles = {row[:2]: row for row in approx_bronze_profile(spark, source).collect()}
    assert len(profiles) == 50
    for entity in ENTITIES:
        rows = read_table(source, entity.raw_table)
        for column in entity.text_columns:
            values = [row[column] for row in rows if row[column] is not None]
            blank_count = sum(not value.strip(" ") for value in values)
            max_length = max(map(len, values), default=None)
            profile = profiles[entity.raw_table, column]
            assert profile[2:6] == (
                len(rows),
                len(rows) - len(values),
                blank_count,
                max_length,
            )
            assert_estimate_within_tolerance(profile.distinct_values, values)


def test_linked_accounts(spark, source):
    hosts = get_reference_records(source, "stg_hosts")
    accounts_by_key = defaultdict(set)
    accounts = {host["host_id"] for host in hosts}
    for host in hosts:
        if "@" in (host["host_email"] or ""):
            accounts_by_key["address", host["host_email"]].add(host["host_id"])
    for row in read_table(source, "listing_feed"):
        if row["listing_id"] is not None and row["host_id"] in accounts:
            accounts_by_key["listing", row["listing_id"]].add(row["host_id"])
    components = find_connected_components(accounts, accounts_by_key.values())
    sizes = Counter(components.values())
    expected = [
        (account, component, sizes[component])
        for account, component in components.items()
    ]
    assert_same_rows(queries.link_host_accounts(spark, source), expected)


def test_connected_components_on_chain_star_and_random_graph(spark, scratch):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(1000, node) for node in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges_df = create_small_df(spark, edges, "a int, b int")
    labels = dict(connected_components(edges_df, scratch).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    pairs = {(labels[node], expected[node]) for node in labels}
    assert len(pairs) == len(set(labels.values())) == len(set(expected.values()))


def test_reports_return_sorted_rows(spark, sample):
    listings = queries.report_listings_by_revenue(spark, sample).collect()
    ranks = [row.revenue_rank for row in listings]
    assert ranks == sorted(ranks)
    trend = queries.report_monthly_trend(spark, sample).collect()
    months = [
        (row.booking_month or "unknown, so last", row.month_rank) for row in trend
    ]
    assert months == sorted(months)
    versions = [row.version_no for row in report_price_history(spark, sample).collect()]
    assert versions == list(range(1, len(versions) + 1))
    assert report_price_history(spark, sample, "no such listing").isEmpty()
