"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the source directory.
Every stage except the last returns documents with the same columns as its input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.sql import quoted
from staylake.llm.corpus import read_table
from staylake.llm.decontamination import decontaminate
from staylake.llm.jaccard_join import drop_near_duplicates
from staylake.llm.line_dedup import drop_repeated_lines
from staylake.llm.packing import pack_documents, assemble_sequences
from staylake.llm.quality_rules import filter_by_quality
from staylake.llm.tokens import Vocabulary
from staylake.session import get_session
from staylake.sources.folders import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _align_to_document_schema(docs, filter_by_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left empty."""
    return _align_to_document_schema(docs, drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the source directory's benchmark table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output."""
    return _after(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the sequences packed by ``run``, each with its token ``ids`` and documents."""
    docs = _after(STAGES[:-1], spark, sf_dir)
    return assemble_sequences(
        pack_documents(docs, Vocabulary.load(spark), with_ids=True)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a source folder, and write the training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    build_training_sequences(get_session(), args.source).write.parquet(args.output)


def _after(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _align_to_document_schema(docs: DataFrame, cleaned_docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for the cleaned documents and select the columns of ``docs``."""
    updated_docs = cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))
    return updated_docs.select(*map(quoted, docs.columns))


if __name__ == "__main__":
    main()
