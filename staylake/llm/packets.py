"""Pack many small fixed-width records into a few Spark rows to reduce shuffle overhead.

A Spark row takes several times the bytes of a hash, so each task sends all its records for a bucket
as a single packet. Packets are transposed into byte planes so that shuffle compression removes the
leading zeros of small numbers.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import runs
from staylake.llm.corpus import get_shuffle_partitions
from staylake.llm.tasks import Batches, Columns, map_batches

PACKET_SCHEMA = "bucket int, packet binary"

_PORTION_BYTES = 32 << 20


def compute_num_buckets(documents: DataFrame, bytes_per_bucket: int) -> int:
    """Compute a bucket count that bounds the number of corpus bytes per bucket."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(get_shuffle_partitions(documents), -(-total_bytes // bytes_per_bucket))


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to a bucket by range partitioning."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def to_packets(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Serialize records into one ``PACKET_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)[order]
    starts, counts = runs(bucket_ids[order])
    packets = [
        record_bytes[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    ]
    return [bucket_ids[order[starts]], packets]


def from_packets(packets: Iterable[bytes], dtype: np.dtype) -> Iterator[np.ndarray]:
    """Deserialize packets and yield their records in chunks of bounded size."""
    chunk = bytearray()
    for packet in packets:
        chunk += np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1).T.tobytes()
        if len(chunk) >= _PORTION_BYTES:
            yield np.frombuffer(chunk, dtype)
            chunk = bytearray()
    if chunk:
        yield np.frombuffer(chunk, dtype)


def map_buckets(
    packets: DataFrame,
    function: Callable[[int, Iterable[bytes]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition the packets by bucket and call ``function`` with each bucket's id and packets."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            (bucket, packet.as_py())
            for batch in batches
            for bucket, packet in zip(batch["bucket"].to_pylist(), batch["packet"])
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            yield from function(bucket, map(itemgetter(1), bucket_rows))

    partitioned = packets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(partitioned, process_partition, schema)
