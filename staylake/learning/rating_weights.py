"""Estimate how much each sub-rating contributes to a review's overall rating."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from staylake.functions.sql import aliased_columns
from staylake.operators.frames import create_small_df
from staylake.schemas import RATINGS, SUB_RATINGS

_SCHEMA = "term string, coefficient double, reviews bigint, r_squared double"


def fit_sub_rating_weights(reviews: DataFrame) -> DataFrame:
    """Regress the rating on the four sub-ratings by least squares and return one row per term.

    Sums and cross products are aggregated in one pass, with ratings scaled by 10 so that they are
    exact integers. If sub-ratings are constant or collinear, the minimum-norm solution is returned.
    """
    valid_reviews = reviews.filter(
        " AND ".join(f"{name} BETWEEN 1 AND 5" for name in RATINGS)
    )
    scaled = valid_reviews.select(
        aliased_columns(**{name: f"bigint({name} * 10)" for name in RATINGS})
    )
    products = map("*".join, combinations_with_replacement(sorted(RATINGS), 2))
    sum_exprs = {term: f"sum({term})" for term in (*RATINGS, *products)}
    sums = scaled.agg(*aliased_columns(reviews="count(*)", **sum_exprs)).first()
    count = sums["reviews"]
    if count == 0:
        return create_small_df(reviews.sparkSession, [], _SCHEMA)

    def covariance(x: str, y: str) -> float:
        return (count * sums["*".join(sorted((x, y)))] - sums[x] * sums[y]) / count**2

    cov_matrix = np.array(
        [[covariance(x, y) for y in SUB_RATINGS] for x in SUB_RATINGS]
    )
    rating_cov = np.array([covariance(name, "rating") for name in SUB_RATINGS])
    weights = np.linalg.lstsq(cov_matrix, rating_cov, rcond=1e-12)[0]
    intercept = (sums["rating"] - weights @ [sums[name] for name in SUB_RATINGS]) / (
        10 * count
    )
    variance = covariance("rating", "rating")
    r_squared = float(weights @ rating_cov / variance) if variance else None
    terms = zip(("intercept", *SUB_RATINGS), (intercept, *weights))
    rows = [(term, float(value), count, r_squared) for term, value in terms]
    return create_small_df(reviews.sparkSession, rows, _SCHEMA)
