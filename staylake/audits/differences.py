"""Diffs between two builds of a table, for review before a release or after a run."""

from pyspark.sql import DataFrame

from staylake.functions.sql import listed, literal, aliased_columns
from staylake.operators.frames import Key, key_columns


def count_column_changes(old_df: DataFrame, new_df: DataFrame, key: Key) -> DataFrame:
    """For each column common to both builds, count the shared keys whose values changed.

    Every row also includes the counts of added and removed keys. Keys may be duplicated or null.
    To avoid a join, the 64-bit hashes of new values are added per key and those of old values are
    subtracted, so unchanged values sum to 0.
    """
    key_cols = key_columns(key)
    value_cols = [
        name
        for name in new_df.columns
        if name in old_df.columns and name not in key_cols
    ]

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        hashes = {
            name: f"cast(xxhash64({name}) AS decimal(19,0)) * {sign}"
            for name in value_cols
        }
        return df.select(*key_cols, *aliased_columns(_sign=str(sign), **hashes))

    def build_column_summary(column: str) -> str:
        return f"""struct(
            {literal(column)} AS column_name,
            count_if(_in_old AND _in_new) AS keys_in_both,
            count_if(_in_old AND _in_new AND {column} != 0) AS keys_changed,
            count_if(NOT _in_old) AS keys_added,
            count_if(NOT _in_new) AS keys_removed
        )"""

    hash_sums = {name: f"sum({name})" for name in value_cols}
    return (
        compute_signed_hashes(old_df, -1)
        .union(compute_signed_hashes(new_df, 1))
        .groupBy(key_cols)
        .agg(
            *aliased_columns(
                _in_old="any(_sign < 0)", _in_new="any(_sign > 0)", **hash_sums
            )
        )
        .selectExpr(f"inline(array({listed(map(build_column_summary, value_cols))}))")
    )
