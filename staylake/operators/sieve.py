"""A Bloom filter that isolates the few rows needing a shuffle by key, so the rest can skip it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.measures import coalesce_zero
from staylake.functions.sql import listed, aliased_columns, quoted
from staylake.operators.frames import Key, key_columns

# At most 16 MB, with under 1% false positives at 12 million keys. Affects performance only.
BLOCKS = 1 << 18
_WORDS = 8


class Sieve:
    """A split-block Bloom filter of distinct keys, stored as a bounded-size broadcast DataFrame.

    Splits rows into ``candidates`` and ``others``, keeping rows with the same key together.
    Too many keys only raise the false positive rate. The key must have the same type everywhere.
    """

    def __init__(self, keys_df: DataFrame, key: Key):
        hash_expr = f"xxhash64({listed(map(quoted, key_columns(key)))})"
        words = {
            f"_word{n}": coalesce_zero(f"bit_or({_bit_mask('_hash', n)})")
            for n in range(_WORDS)
        }
        # Shuffle before aggregating, because hashes are much narrower than blocks.
        hashes_df = keys_df.select(*aliased_columns(_hash=hash_expr)).repartition(
            F.expr(_block("_hash"))
        )
        self._blocks = hashes_df.groupBy(*aliased_columns(_block=_block("_hash"))).agg(
            *aliased_columns(**words)
        )
        bit_checks = (
            f"({word} & {_bit_mask(hash_expr, n)}) != 0" for n, word in enumerate(words)
        )
        self._passes = F.expr(
            " AND ".join([f"_block = {_block(hash_expr)}", *bit_checks])
        )

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Key) -> "Sieve":
        """Build a Bloom filter of the duplicate keys in ``rows``. Only the keys are shuffled."""
        counts_df = rows.groupBy(key_columns(key)).agg(
            *aliased_columns(_rows="count(*)")
        )
        return cls(counts_df.filter("_rows > 1"), key)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return rows.join(F.broadcast(self._blocks), self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(F.broadcast(self._blocks), self._passes, "left_anti")


def _block(hash_expr: str) -> str:
    return f"(hash({hash_expr}) & {BLOCKS - 1})"


def _bit_mask(hash_expr: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftright({hash_expr}, {6 * word}) & 63))"
