"""Entity resolution for host accounts."""

from pyspark.sql import DataFrame

from staylake.functions.sql import aliased_columns
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup, semi_join
from staylake.sources.folders import Scratch


def group_linked_accounts(
    hosts: DataFrame, listing_versions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each account's group ID (the minimum ``host_id`` in the group) and group size.

    Accounts are linked if they share an email address or have owned the same listing. Links are
    transitive. The result is only valid for the lifetime of ``scratch``.
    """
    hosts_with_email = hosts.filter("contains(host_email, '@')")
    owned_listings = semi_join(
        listing_versions.filter("listing_id IS NOT NULL"), hosts, "host_id"
    )
    edges = _build_account_edges(hosts_with_email, "host_email").union(
        _build_account_edges(owned_listings, "listing_id")
    )
    members = connected_components(edges, scratch).withColumnRenamed("node", "host_id")
    groups = members.groupBy("component").agg(
        *aliased_columns(_least="min(host_id)", _size="count(*)")
    )
    accounts = hosts.select("host_id").distinct()
    return accounts.join(
        lookup(members, groups, "component"), "host_id", "left"
    ).select(
        "host_id",
        *aliased_columns(
            group_id="coalesce(_least, host_id)", group_size="coalesce(_size, 1)"
        )
    )


def _build_account_edges(df: DataFrame, join_key: str) -> DataFrame:
    """Link accounts that share a join key to their minimum ``host_id`` to avoid pairwise edges."""
    accounts = df.selectExpr(join_key, "host_id AS a").distinct()
    hubs = accounts.groupBy(join_key).agg(
        *aliased_columns(b="min(a)", _holders="count(*)")
    )
    return lookup(accounts, hubs.filter("_holders > 1"), join_key, "inner").select(
        "a", "b"
    )
