"""A tokenized corpus stored as raw binary shards, with constant-time lookup by document id.

Directory layout:

- ``shards/<number>.bin``: raw little-endian token ids, 16 bits wide if the vocabulary fits.
  Concatenating the shards in filename order gives the corpus in ascending ``doc_id`` order.
- ``index/<part>.mph``: a minimal perfect hash function over the document ids that hash to this
  partition, and a ``_LOCATION_DTYPE`` record for each document.
- ``catalog``: the locations of all rows as Parquet, for listing and scanning the store.
- ``store.json``: the token id dtype and the number of index partitions. It is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.llm import perfect_hash
from staylake.llm.arrays import lengths_to_offsets, runs
from staylake.llm.corpus import select_id_and_text
from staylake.llm.files import new_file, open_file
from staylake.llm.tasks import BLOCK_BYTES, Batches, Columns, blocks, map_batches
from staylake.llm.tokens import Vocabulary
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch, create_new_folder, write_file

_LOCATION_DTYPE = np.dtype(
    [("shard", "<i8"), ("offset", "<i8"), ("start", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, start long, n_tokens long"

# A shard number is the task's partition id followed by a per-task sequence number of this many bits.
_SHARD_BITS = 20
# The seed used by Spark's xxhash64.
_SPARK_SEED = 42


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = 1 << 28,
    keys_per_part: int = 100_000,
) -> "TokenStore":
    """Tokenize the documents into a new store. The folder must not exist yet.

    A shard ends with the document that reaches its ``shard_tokens`` boundary. Every row is stored,
    with null or empty text encoded as just the end-of-document token. Rows with a null ``doc_id``
    sort last. The index points to the first row for each ``doc_id``; the remaining rows are
    available through ``TokenStore.unindexed``.
    """
    spark = documents.sparkSession
    num_partitions = max(1, -(-documents.count() // keys_per_part))
    id_type = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    store = TokenStore(create_new_folder(spark, folder), id_type, num_partitions)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shards = partial(
        _write_shards, store=store, vocabulary=vocabulary, shard_tokens=shard_tokens
    )
    with Scratch(spark) as scratch:
        locations_df = map_batches(
            sorted_df,
            write_shards,
            "doc_id long, shard long, offset long, n_tokens long",
        )
        _build_catalog(scratch.keep(locations_df)).write.parquet(
            f"{store.folder}/catalog"
        )
    # Add a placeholder row per index partition so that empty partitions still get a file.
    placeholders_df = spark.range(num_partitions).selectExpr("int(id) AS part")
    entries_df = _with_index_partition(
        store.catalog(spark).filter("is_indexed"), num_partitions
    )
    entries_df = _repartition_by_file(
        entries_df.unionByName(placeholders_df, allowMissingColumns=True), "part"
    )
    map_batches(entries_df, partial(_write_index, store=store), "part int").count()
    metadata = json.dumps({"id_type": id_type, "parts": num_partitions})
    write_file(spark, f"{store.folder}/store.json", metadata.encode())
    return store


@dataclass(frozen=True)
class TokenStore:
    """A store reader that supports point lookups without Spark and bulk reads with Spark."""

    folder: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a fully written store from an absolute path or URI."""
        with open_file(f"{folder}/store.json") as metadata_file:
            return cls(folder, **json.loads(metadata_file.read()))

    def shard_file(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/shards/{shard:016d}.bin"

    def index_file(self, partition_id: int) -> str:
        """Return the file path of an index partition."""
        return f"{self.folder}/index/{partition_id:08d}.mph"

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        A lookup takes a few small reads regardless of the size of the store.
        """
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _SPARK_SEED)
        with open_file(
            self.index_file(int.from_bytes(digest, signed=True) % self.parts)
        ) as index:
            _, locations = perfect_hash.find(
                perfect_hash.make_random_access_reader(index.read_at),
                key,
                _LOCATION_DTYPE,
            )
        if not len(locations):
            return None
        shard, offset, _, n_tokens = locations[0].tolist()
        with open_file(self.shard_file(shard)) as file:
            return self._ids_at(file, offset, n_tokens)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the location and ``is_indexed`` flag of every row."""
        return spark.read.parquet(f"{self.folder}/catalog")

    def unindexed(self, spark: SparkSession) -> DataFrame:
        """Return the locations of rows whose ``doc_id`` is null or duplicates an earlier row's."""
        return self.catalog(spark).filter("NOT is_indexed").drop("is_indexed")

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in the index, dropping null and unmatched ids."""
        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        partitioned_df = _repartition_by_file(
            _with_index_partition(doc_ids_df, self.parts), "part"
        )
        return map_batches(partitioned_df, self._locate, _LOCATION_SCHEMA)

    def read(self, locations_df: DataFrame) -> DataFrame:
        """Return each document's corpus offset ``start`` and its ``ids`` as little-endian uint32."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            _repartition_by_file(locations_df, "shard", "offset"), self._read, schema
        )

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        for partition_id, batch in _split_batches_by_column(batches, "part"):
            doc_ids = batch["doc_id"].to_numpy()
            with open_file(self.index_file(partition_id)) as index:
                reader = perfect_hash.make_memory_reader(index.read())
            matched_idx, locations = perfect_hash.find(reader, doc_ids, _LOCATION_DTYPE)
            yield [
                doc_ids[matched_idx],
                *(locations[name] for name in _LOCATION_DTYPE.names),
            ]

    def _read(self, batches: Batches) -> Iterator[Columns]:
        for shard, batch in _split_batches_by_column(batches, "shard"):
            token_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            with open_file(self.shard_file(shard)) as file:
                for start, count in zip(*runs(4 * token_offsets // BLOCK_BYTES)):
                    block = batch.slice(start, count)
                    spans = zip(
                        block["offset"].to_pylist(), block["n_tokens"].to_pylist()
                    )
                    token_ids = [
                        self._ids_at(file, *span).astype("<u4").tobytes()
                        for span in spans
                    ]
                    yield [
                        block["doc_id"],
                        block["start"],
                        block["n_tokens"],
                        token_ids,
                    ]

    def _ids_at(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            file.read_at(itemsize * n_tokens, itemsize * offset), self.id_type, n_tokens
        )


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.selectExpr("*", f"int(pmod(xxhash64(doc_id), {num_partitions})) AS part")


def _repartition_by_file(df: DataFrame, file_col: str, *sort_cols: str) -> DataFrame:
    """Repartition and sort so that each file's rows are contiguous within one partition."""
    return df.repartition(file_col).sortWithinPartitions(file_col, *sort_cols)


def _split_batches_by_column(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the value of ``column`` changes, yielding (value, slice) pairs."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, count in zip(*runs(values)):
            yield int(values[start]), batch.slice(start, count)


def _write_shards(
    batches: Batches, store: TokenStore, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[Columns]:
    """Tokenize a partition into shard files and yield each document's location.

    File names and contents are deterministic for a given partition, so retries are idempotent.
    """

    def iter_shard_chunks() -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        total_tokens = 0
        for block in blocks(batches):
            token_ids, offsets = vocabulary.encode(block["text"])
            local_shards = (total_tokens + offsets[:-1]) // shard_tokens
            for start, count in zip(*runs(local_shards)):
                chunk_offsets = offsets[start : start + count + 1]
                doc_ids = block["doc_id"].slice(start, count)
                yield int(local_shards[start]), doc_ids, token_ids[
                    chunk_offsets[0] : chunk_offsets[-1]
                ], np.diff(chunk_offsets)
            total_tokens += len(token_ids)

    for local_shard, chunks in groupby(iter_shard_chunks(), itemgetter(0)):
        shard = (TaskContext.get().partitionId() << _SHARD_BITS) + local_shard
        tokens_written = 0
        with new_file(store.shard_file(shard)) as file:
            for _, doc_ids, token_ids, lengths in chunks:
                file.write(token_ids.astype(store.id_type).tobytes())
                yield [
                    doc_ids,
                    np.full(len(doc_ids), shard),
                    tokens_written + lengths_to_offsets(lengths)[:-1],
                    lengths,
                ]
                tokens_written += len(token_ids)


def _build_catalog(locations_df: DataFrame) -> DataFrame:
    """Add ``start`` and ``is_indexed``. The running total's window has only one row per shard."""
    shard_sizes_df = locations_df.groupBy("shard").agg(
        *aliased_columns(size="sum(n_tokens)")
    )
    shard_offsets_df = shard_sizes_df.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS base"
    )
    duplicates_df = (
        locations_df.groupBy("doc_id")
        .agg(*aliased_columns(copies="count(*)", earliest="min(struct(shard, offset))"))
        .filter("copies > 1")
    )
    return lookup(
        lookup(locations_df, shard_offsets_df, "shard"), duplicates_df, "doc_id"
    ).selectExpr(
        "doc_id",
        "shard",
        "offset",
        "base + offset AS start",
        "n_tokens",
        "doc_id IS NOT NULL AND (copies IS NULL OR earliest = struct(shard, offset)) AS is_indexed",
    )


def _write_index(batches: Batches, store: TokenStore) -> Iterator[Columns]:
    for partition_id, chunks in groupby(
        _split_batches_by_column(batches, "part"), itemgetter(0)
    ):
        entries = pa.Table.from_batches(map(itemgetter(1), chunks)).drop_null()
        locations = np.empty(len(entries), _LOCATION_DTYPE)
        for name in _LOCATION_DTYPE.names:
            locations[name] = entries[name].to_numpy()
        with new_file(store.index_file(partition_id)) as file:
            file.write(perfect_hash.build(entries["doc_id"].to_numpy(), locations))
        yield [[partition_id]]
