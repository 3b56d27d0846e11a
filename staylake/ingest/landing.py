"""Read and parse landing CSV files, represented as rows of ``path``, ``arrived_at`` and ``content``.

Data files are stored at ``<entity>/ingestion_date=<day>/<name>.csv``. The header must match the
entity's fields exactly and in order, and each record must have as many fields as the header.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylake.functions import csv_text
from staylake.functions.sql import listed, literal, aliased_columns
from staylake.schemas import ENTITIES, Entity
from staylake.sources.folders import qualify_path, stored
from staylake.sources.raw import UNLIMITED_FILE_AGE, MAX_BATCH_BYTES, table_location

NOTIFICATION_TABLE = "landing_files"
NOTIFICATION_SCHEMA = "path string, arrived_at timestamp_ntz, content string"
MAX_FILE_BYTES = 256 << 20

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ENTITY_NAMES = "|".join(entity.name for entity in ENTITIES)
_DATA_PATH = literal(rf"^({_ENTITY_NAMES})/ingestion_date=([^/]+)/[^/]+\.csv\z")
_DECLARED_HEADERS = listed(
    f"'{entity.name}', {literal([*entity.fields])}" for entity in ENTITIES
)


def read_file_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Read the file notifications from a source folder's ``landing_files`` table."""
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(
        table_location(source, NOTIFICATION_TABLE)
    )


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Read the UTF-8 files under a landing folder, as a batch or a stream of new files.

    Each file is read as a single value and must fit in task memory. Files over ``max_file_bytes``
    are not opened: they get null content and a load logs them as 'too_large'. Use
    ``read_landing_csv`` to read them.
    """
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    files_df = reader.schema(_FILE_SCHEMA).load(
        folder,
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    metadata_cols = aliased_columns(
        path=f"substr(path, {len(qualify_path(spark, folder)) + 2})",
        arrived_at="cast(modificationTime AS timestamp_ntz)",
    )
    within_limit_df, oversized_df = (
        files_df.filter(f"length {op} {max_file_bytes}").select(
            *metadata_cols, *aliased_columns(content=content_expr)
        )
        for op, content_expr in (("<=", "string(content)"), (">", "string(NULL)"))
    )
    return within_limit_df.union(oversized_df)


def read_landing_csv(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's landing files as a raw table, without loading them into Bronze.

    Uses Spark's built-in CSV reader, which supports any file size and partition pruning by date.
    Unlike a Bronze load, it fails on an invalid header or record and percent-decodes partition
    values. In files with CRLF line endings, it also converts line breaks within fields to LF.
    """
    csv_df = spark.read.csv(
        f"{folder}/{entity.name}",
        schema=listed(f"{name} string" for name in entity.text_columns),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )
    arrived_at_expr = "cast(_metadata.file_modification_time AS timestamp_ntz)"
    return csv_df.select("*", *aliased_columns(arrived_at=arrived_at_expr))


def deduplicate_files(
    files_df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stored
) -> DataFrame:
    """Deduplicate file notifications by path.

    ``materialize`` writes out the duplicate paths. If there are few, only their contents are shuffled.
    """
    duplicate_paths_df = materialize(
        files_df.groupBy("path").count().filter("count > 1")
    )
    unique_df, duplicates_df = (
        files_df.join(duplicate_paths_df, "path", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["path"]))


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``entity``, ``ingestion_date``, and the actual (``header``) and expected (``declared``) fields.

    All four columns are null for non-data files.
    """
    is_data_file = f"path RLIKE {_DATA_PATH}"
    extracted_cols = aliased_columns(
        entity=f"IF({is_data_file}, regexp_extract(path, {_DATA_PATH}, 1), NULL)",
        ingestion_date=f"IF({is_data_file}, regexp_extract(path, {_DATA_PATH}, 2), NULL)",
        _first=f"IF({is_data_file}, {csv_text.extract_first_record('content')}, NULL)",
    )
    header_cols = aliased_columns(
        header=csv_text.fields("_first"), declared=f"map({_DECLARED_HEADERS})[entity]"
    )
    return (
        files_df.select("*", *extracted_cols).select("*", *header_cols).drop("_first")
    )


def split_records(files_df: DataFrame, by_name: bool = False) -> DataFrame:
    """Explode deduplicated files into one row per CSV record, with the file's ``status``.

    ``record_no`` 0 is the header row, emitted even if the file has no header. Valid records have
    their values in ``fields``. All others have null ``fields`` and their raw text in ``record``.

    ``by_name`` also accepts reordered or extra columns, as long as each declared column appears
    exactly once. Fields are then reordered to match the schema, and extra ones are dropped.
    """
    is_valid_header = "header = declared"
    fields_expr = "fields"
    if by_name:
        known_names = "filter(header, name -> array_contains(declared, name))"
        is_valid_header = f"sort_array({known_names}) = sort_array(declared)"
        fields_expr = "transform(positions, position -> element_at(fields, position))"
    file_cols = aliased_columns(
        status=f"""CASE
            WHEN entity IS NULL THEN 'ignored' WHEN content IS NULL THEN 'too_large'
            WHEN header IS NULL THEN 'empty' WHEN {is_valid_header} THEN 'loaded' ELSE 'bad_header'
        END""",
        width="size(header)",
        positions="transform(declared, name -> int(array_position(header, name)))",
    )
    records_expr = f"IF(entity IS NULL, NULL, {csv_text.extract_records('content')})"
    is_valid_record = "status = 'loaded' AND no > 0 AND size(fields) = width"
    record_cols = aliased_columns(
        record_no="coalesce(no, 0)",
        fields=f"IF({is_valid_record}, {fields_expr}, NULL)",
        record=f"IF({is_valid_record}, NULL, record)",
    )
    return (
        with_header(files_df)
        .select("*", *file_cols)
        .selectExpr("*", f"posexplode_outer({records_expr}) AS (no, record)")
        .select("*", *aliased_columns(fields=csv_text.fields("record")))
        .select(
            "path", "arrived_at", "entity", "ingestion_date", "status", *record_cols
        )
    )


def get_valid_rows(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's valid records as ``source_path`` and raw columns, with empty fields as null."""
    field_exprs = [
        f"nullif(fields[{index}], '') AS {name}"
        for index, name in enumerate(entity.fields)
    ]
    return records_df.filter(
        f"entity = '{entity.name}' AND fields IS NOT NULL"
    ).selectExpr("path AS source_path", *field_exprs, "ingestion_date", "arrived_at")


def get_rejected_rows(records_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection ``reason``."""
    reason_expr = "IF(status = 'bad_header', 'bad_header', 'field_count') AS reason"
    return records_df.filter("record_no > 0 AND record IS NOT NULL").selectExpr(
        "path", "entity", "record_no", reason_expr, "record"
    )


def summarize_file_outcomes(records_df: DataFrame) -> DataFrame:
    """Return one row per file, with its status, loaded and rejected row counts, and header."""
    agg_cols = aliased_columns(
        rows_loaded="count_if(record_no > 0 AND record IS NULL)",
        rows_rejected="count_if(record_no > 0 AND record IS NOT NULL)",
        header="max(IF(record_no = 0, record, NULL))",
    )
    return records_df.groupBy(
        "path", "entity", "ingestion_date", "status", "arrived_at"
    ).agg(*agg_cols)


def read_entity(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows an entity's files would add to Bronze, filtering out other files before parsing."""
    entity_files_df = deduplicate_files(
        files_df.filter(f"startswith(path, '{entity.name}/')")
    )
    return get_valid_rows(split_records(entity_files_df), entity)


def build_header_catalog(files_df: DataFrame) -> DataFrame:
    """List each entity's distinct headers, where they occur, and how they differ from the schema."""

    def array_diff_expr(left: str, right: str) -> str:
        return f"max(array_join(sort_array(array_except({left}, {right})), ','))"

    agg_cols = aliased_columns(
        files="count(*)",
        folders="count(DISTINCT ingestion_date)",
        first_folder="min(ingestion_date)",
        last_folder="max(ingestion_date)",
        missing_columns=array_diff_expr("declared", "names"),
        extra_columns=array_diff_expr("names", "declared"),
        matches_schema="every(names = declared)",
    )
    return (
        with_header(files_df)
        .selectExpr("path", "entity", "ingestion_date", "declared", "header AS names")
        .distinct()
        .filter("names IS NOT NULL")
        .groupBy("entity", *aliased_columns(header="array_join(names, ',')"))
        .agg(*agg_cols)
    )
