"""Queries that run each corpus operator on a full table from a source folder."""

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.sql import literal, aliased_columns
from staylake.llm import warc
from staylake.llm.corpus import select_id_and_text, read_table
from staylake.llm.decontamination import find_contamination
from staylake.llm.jaccard_join import find_near_duplicate_groups
from staylake.llm.line_dedup import dedup_lines
from staylake.llm.packing import pack_documents
from staylake.llm.quality_rules import judge_quality
from staylake.llm.secret_scan import BASE_KINDS, KINDS, scan_secrets
from staylake.llm.substring_dedup import remove_duplicate_substrings
from staylake.llm.token_store import write_token_store
from staylake.llm.tokens import Vocabulary
from staylake.sources.folders import stored, new_scratch_path


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), width=4, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return pack_documents(
        read_table(spark, source, "documents"), Vocabulary.load(spark, tokenizer)
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove substrings of 200+ bytes repeated in the corpus and return per-document metrics."""
    metrics = aliased_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    deduped_df = remove_duplicate_substrings(
        read_table(spark, source, "documents"), min_bytes=200
    )
    return deduped_df.select("doc_id", "n_bytes", *metrics)


def token_store_round_trip(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents as binary token shards, then read each one back through the index."""
    documents = read_table(spark, source, "documents")
    vocabulary = Vocabulary.load(spark, tokenizer)
    store = write_token_store(documents, folder or new_scratch_path(spark), vocabulary)
    tokens_df = store.read(store.locate(documents).union(store.unindexed(spark)))
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduped_df = dedup_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    run_count_expr = "bigint(size(removed_runs)) AS n_runs_removed"
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_lines_removed", run_count_expr, "text"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, cleaned text and ``kept`` flag."""
    return judge_quality(
        select_id_and_text(read_table(spark, source, "documents"))
    ).drop("text")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    Spans of base kinds cover the full regex match, so an ``assign`` span starts at the name.
    """

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_secrets = (
        f"filter(secrets, s -> array_contains({literal(BASE_KINDS)}, s.kind))"
    )
    counts = {
        f"n_{k}": f"bigint(size(filter(secrets, s -> s.kind = '{k}')))"
        for k in BASE_KINDS
    }
    columns = aliased_columns(
        **counts,
        base_sha256=f"sha2({format_spans(base_secrets)}, 256)",
        spans=format_spans("secrets"),
    )
    documents = select_id_and_text(read_table(spark, source, "documents"))
    sort_keys = f"s.start - s.prefix AS start, array_position({literal(KINDS)}, s.kind) AS place, at"
    match_struct = f"struct({sort_keys}, s.kind AS kind, s.end AS end)"
    sorted_matches = f"sort_array(transform(secrets, (s, at) -> {match_struct}))"
    secrets_df = scan_secrets(documents).select(
        "doc_id", *aliased_columns(secrets=sorted_matches)
    )
    return secrets_df.select("doc_id", *columns)


def warc_round_trip(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, then read back and summarize."""
    files = warc.write_warc(
        read_table(spark, source, "pages"), folder or new_scratch_path(spark)
    )
    metrics = aliased_columns(
        payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
    )
    entries = stored(warc.read_warc(files).select("*", *metrics).drop("payload"))
    if gap := warc.select_gaps(entries).first():
        raise OSError(f"An archive that was just written is damaged: {gap}")
    resolved_df = warc.resolve_revisits(
        warc.select_captures(entries), "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
