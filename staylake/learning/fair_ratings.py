"""Listing ratings adjusted for reviewer bias.

A rating is modelled as the global mean plus a listing offset plus a reviewer offset, fitted by
least squares with an L2 penalty on all offsets. Reviewer offsets are eliminated in closed form.
This leaves one equation per listing, solved with the Chronopoulos-Gear variant of the conjugate
gradient method, which needs one pass over the reviews per iteration. Vectors are stored as
DataFrames; only three scalars per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame

from staylake.functions.measures import safe_divide
from staylake.functions.sql import literal, aliased_columns
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch

L2_PENALTY = 2
TOLERANCE = 5e-4
_MAX_ITERATIONS = 500

# Solver state columns that stay constant across iterations.
_STATIC_COLUMNS = ["listing_id", "reviews", "stars", "diagonal", "row_sum"]


def adjusted_ratings(
    reviews_df: DataFrame, scratch: Scratch, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each listing's mean and adjusted rating, the latter within ``tolerance`` of the optimum.

    ``reviews_df`` must have one row per review. The result is only valid while ``scratch`` is open.
    """
    pair_keys = ["listing_id", "reviewer_id"]
    valid_df = reviews_df.dropna(subset=pair_keys).filter("rating BETWEEN 1 AND 5")
    agg_cols = aliased_columns(reviews="count(*)", stars="sum(rating)")
    pairs_df = scratch.keep(valid_df.groupBy(pair_keys).agg(*agg_cols))
    global_mean = literal(
        pairs_df.selectExpr(safe_divide("sum(stars)", "sum(reviews)")).first()[0] or 0.0
    )
    solution_df = _solve_offsets(
        scratch.keep(_build_linear_system(pairs_df, global_mean)),
        pairs_df,
        scratch,
        tolerance,
    )
    rating_cols = aliased_columns(
        plain_rating=safe_divide("stars", "reviews"),
        adjusted_rating=f"{global_mean} + offset",
    )
    return solution_df.select("listing_id", "reviews", *rating_cols)


def _build_linear_system(pairs_df: DataFrame, global_mean: str) -> DataFrame:
    """Build each listing's equation: right-hand side (``residual``), ``diagonal`` and ``row_sum``."""
    deviation = f"(stars - reviews * {global_mean})"
    weight = f"(reviews / (guest_reviews + {L2_PENALTY}))"
    reviewers_df = pairs_df.groupBy("reviewer_id").agg(
        *aliased_columns(guest_reviews="sum(reviews)", guest_excess=f"sum({deviation})")
    )
    equation_cols = aliased_columns(
        reviews="sum(reviews)",
        stars="sum(stars)",
        residual=f"sum({deviation} - {weight} * guest_excess)",
        diagonal=f"{L2_PENALTY} + sum(reviews - {weight} * reviews)",
        row_sum=f"{L2_PENALTY} + sum({weight} * {L2_PENALTY})",
        **dict.fromkeys(("offset", "direction", "effect"), literal(0.0)),
    )
    return (
        lookup(pairs_df, reviewers_df, "reviewer_id", "inner")
        .groupBy("listing_id")
        .agg(*equation_cols)
    )


def _with_matrix_vector_product(state_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add ``trial`` (the preconditioned residual) and ``product`` (the system matrix times ``trial``)."""
    preconditioned_df = state_df.selectExpr("*", "residual / diagonal AS trial")
    reviewers_df = (
        lookup(
            pairs_df,
            preconditioned_df.select("listing_id", "trial"),
            "listing_id",
            "inner",
        )
        .groupBy("reviewer_id")
        .agg(
            *aliased_columns(
                absorbed=f"sum(reviews * trial) / (sum(reviews) + {L2_PENALTY})"
            )
        )
    )
    corrections_df = (
        lookup(pairs_df, reviewers_df, "reviewer_id", "inner")
        .groupBy("listing_id")
        .agg(*aliased_columns(absorbed="sum(reviews * absorbed)"))
    )
    product_expr = f"(reviews + {L2_PENALTY}) * trial - absorbed AS product"
    return preconditioned_df.join(corrections_df, "listing_id").selectExpr(
        *preconditioned_df.columns, product_expr
    )


def _solve_offsets(
    state_df: DataFrame, pairs_df: DataFrame, scratch: Scratch, tolerance: float
) -> DataFrame:
    """Run conjugate gradient iterations until the error bound on ``offset`` is within ``tolerance``.

    The matrix has non-positive off-diagonal entries and positive row sums, so each offset's error
    is bounded by the maximum ratio of absolute residual to row sum.
    """
    prev_gamma, alpha = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        (error_bound,) = state_df.selectExpr("max(abs(residual) / row_sum)").first()
        if error_bound is None or error_bound <= tolerance:
            return state_df
        state_df = scratch.keep(_with_matrix_vector_product(state_df, pairs_df))
        dot_products_df = state_df.selectExpr(
            "sum(residual * trial)", "sum(product * trial)"
        )
        gamma, delta = dot_products_df.first()
        beta = gamma / prev_gamma
        prev_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = f"(trial + {literal(beta)} * direction)"
        direction_product = f"(product + {literal(beta)} * effect)"
        updated_cols = aliased_columns(
            offset=f"offset + {literal(alpha)} * {direction}",
            residual=f"residual - {literal(alpha)} * {direction_product}",
        )
        state_df = state_df.select(
            *_STATIC_COLUMNS,
            *updated_cols,
            *aliased_columns(direction=direction, effect=direction_product),
        )
    raise ArithmeticError(f"The offsets did not settle within {_MAX_ITERATIONS} steps.")
