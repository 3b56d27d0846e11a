"""Mergeable approximate distinct counts using theta sketches.

A theta sketch is exact up to 2**14 values and has a standard error of 0.8% above that. Its size
grows with cardinality, up to 128 KiB, so millions of small groups stay cheap. Unlike
``hll_sketch_agg``, its estimate depends only on the set of values, not on their order.
"""

_LG_NOMINAL_ENTRIES = 14


def build_sketch(expr: str) -> str:
    """Build a sketch of the non-null values, hashing them because sketches skip empty strings."""
    return f"theta_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_LG_NOMINAL_ENTRIES})"


def merge_sketches(sketches: str) -> str:
    """Aggregate sketches into their union."""
    return f"theta_union_agg({sketches}, {_LG_NOMINAL_ENTRIES})"


def estimate_distinct_count(sketch: str) -> str:
    """Estimate the number of distinct values from a sketch."""
    return f"theta_sketch_estimate({sketch})"
