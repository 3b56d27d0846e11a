"""Cluster hosts by booking volume, cancellation rate, rating and response rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.measures import coalesce_zero, safe_divide
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.session import map_concurrently
from staylake.sources.folders import Scratch

# k-means runs once per seed in a group. The next group is tried only if empty clusters remain.
_SEED_GROUPS = [range(start, start + 3) for start in range(0, 15, 3)]


def host_segments(
    host_mart: DataFrame, scratch: Scratch, n_segments: int = 5
) -> DataFrame:
    """Assign a k-means segment to each host that has bookings, reviews and a response rate.

    The result is only valid until ``scratch`` is cleaned up.
    """
    active = host_mart.filter(
        "total_bookings > 0 AND avg_rating > 0 AND response_rate IS NOT NULL"
    )
    metrics = ("cancellation_rate_pct", "avg_rating", "response_rate")
    feature_cols = aliased_columns(
        volume="log1p(total_bookings)", **{name: f"double({name})" for name in metrics}
    )
    features = _standardise_features(
        scratch.keep(active.select("host_id", *feature_cols))
    )
    weighted_features = scratch.keep(features.groupBy("features").count())
    k = min(n_segments, weighted_features.count())
    if k < 2:
        assignments = features.withColumn("segment", F.lit(0))
    else:
        assignments = _fit_best_kmeans(weighted_features, k).transform(features)
    # One row per segment, so safe to broadcast.
    sizes = assignments.groupBy("segment").agg(
        *aliased_columns(segment_size="count(*)")
    )
    return assignments.join(F.broadcast(sizes), "segment").select(
        "host_id", "segment", "segment_size"
    )


def _standardise_features(hosts: DataFrame) -> DataFrame:
    """Z-score all columns except ``host_id`` into a ``features`` vector; constant columns get 0."""
    feature_cols = hosts.drop("host_id").columns
    stats = hosts.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols)
    )
    z_scores = listed(
        coalesce_zero(safe_divide(f"{name} - {literal(mean)}", literal(stddev)))
        for name, (mean, stddev) in zip(feature_cols, stats.first())
    )
    return hosts.select(
        "host_id", array_to_vector(F.expr(f"array({z_scores})")).alias("features")
    )


def _fit_best_kmeans(weighted_features: DataFrame, n_segments: int) -> KMeansModel:
    """Try several seeds and return the model with the fewest empty clusters, then lowest cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(
            k=n_segments, seed=seed, weightCol="count", predictionCol="segment"
        )
        model = kmeans.setMaxIter(100).setTol(0.02).fit(weighted_features)
        n_empty = n_segments - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty, model.summary.trainingCost, seed, model

    trials = []
    for seeds in _SEED_GROUPS:
        trials += map_concurrently(weighted_features.sparkSession, fit_with_seed, seeds)
        n_empty, _, _, best_model = min(trials)
        if not n_empty:
            break
    return best_model
