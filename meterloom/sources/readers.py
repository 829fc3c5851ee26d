"""Read each input with an explicit schema, from its original text files or from Parquet.

A path ending in ``.parquet`` is a table with the dataset's schema. Any other path contains raw text or CSV
files. Both yield the same columns, so jobs are independent of the input format. Reading a folder
that an earlier job only partially wrote raises an error rather than returning incomplete data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.functions.clock import instant_to_standard_time
from meterloom.functions.energy import nan_to_null
from meterloom.functions.text import is_bad_number, parse_iso_time, parse_slash_time
from meterloom.operators.relational import join_lookup, build_pruning_filter
from meterloom.schemas import Dataset
from meterloom.sources.folder import Folder
from meterloom.sources.meter_files import (
    list_top_level_files,
    meter_id_from_path,
    read_meter_files,
    short_name,
)
from meterloom.sources.task_files import list_empty_files, list_files
from meterloom.sources.text_files import (
    FileFilter,
    Lines,
    all_files,
    file_name_of,
    explode_line_blocks,
    read_lines,
)

# RFC 4180 quoting without whitespace trimming, so that text round-trips exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LINES_PER_PART_FILE = 2**40


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    return spark.read.schema(dataset.ddl).parquet(path)


def is_parquet_dataset(spark: SparkSession, path: str, dataset: Dataset) -> bool:
    """Check whether ``path`` is a Parquet table containing all of the dataset's columns."""
    return is_parquet(path) and set(dataset.columns) <= set(
        spark.read.parquet(path).columns
    )


def read_table(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a Parquet table, or CSV files with a header and columns in schema order. NaN is converted to null."""
    _raise_if_half_written(spark, path)
    if is_parquet(path):
        return without_nan(read_parquet(spark, path, dataset))
    string_schema = ", ".join(f"{column} string" for column in dataset.csv_header)
    # An empty field is null regardless of nullValue. With the default, a quoted empty string would be null too.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=_must_read_whole(spark, path), nullValue="\0"
    )
    raw_df = reader.csv(path, schema=string_schema)
    return without_nan(
        raw_df.select(
            *[F.col(name).try_cast(dtype) for name, dtype in dataset.types.items()]
        )
    )


def without_nan(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_deliveries(
    spark: SparkSession, path: str, file_filter: FileFilter = all_files
) -> Lines:
    """Read all delivered lines, accepted or not, from the input files matching ``file_filter``.

    A text file's modification time is used as its arrival time. A zero-byte file yields a single empty line so that
    it is reported as failed. Unreadable files are skipped entirely and listed in ``unreadable``.
    """
    if is_parquet(path):
        table = read_parquet(spark, path, schemas.EXCHANGE_LINES)
        return Lines(table.filter(file_filter(F.col("_metadata.file_path"))), {})
    lines, unreadable = read_lines(spark, path, file_filter, skip_unreadable=True)
    empty_files = list_empty_files(spark, path).filter(file_filter(F.col("location")))
    empty_files = empty_files.select(
        F.col("location").alias("file_path"),
        F.lit(1).alias("line_no"),
        F.lit("").alias("line_text"),
    )
    return Lines(
        as_exchange_lines(lines.unionByName(empty_files, allowMissingColumns=True)),
        unreadable,
    )


def read_exchange_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the lines from ``read_deliveries``. Unreadable files are only logged as warnings."""
    return read_deliveries(spark, path).lines


def as_exchange_lines(lines: DataFrame) -> DataFrame:
    file_name = file_name_of(F.col("file_path"))
    received_at = instant_to_standard_time(F.col("modified_at"))
    return lines.select(
        file_name.alias("file_name"),
        "line_no",
        received_at.alias("received_at"),
        "line_text",
    )


def list_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``source`` name, ``n_bytes`` and ``modified_at`` of each input file without opening it."""
    empty_files = list_empty_files(spark, path).withColumn("n_bytes", F.lit(0))
    files = list_files(spark, path).unionByName(empty_files, allowMissingColumns=True)
    modified_at = F.coalesce(F.unix_millis("modified_at"), F.lit(0)).alias(
        "modified_at"
    )
    return files.select(
        file_name_of(F.col("location")).alias("source"), "n_bytes", modified_at
    )


def read_meter_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of per-meter record or candidate files."""
    _raise_if_half_written(spark, path)
    if is_parquet(path):
        return read_parquet(spark, path, schemas.METER_LINES)
    part_no = F.regexp_extract(
        "file_path", r"/id=[^/]+/part-([0-9]+)[^/]*\z", 1
    ).try_cast("bigint")
    line_no = F.coalesce(part_no, F.lit(0)) * _LINES_PER_PART_FILE + F.col("line_no")
    return read_meter_files(spark, path).lines.select(
        "id", line_no.alias("line_no"), "line_text"
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read settled readings from a table or from per-meter ``dt,fl,kWh`` files.

    A line with an unparseable timestamp or value gets a null ``dt`` so that jobs can report it.
    """
    if is_parquet(path):
        return read_table(spark, path, schemas.READINGS)
    _raise_if_half_written(spark, path)
    lines = read_meter_files(spark, path).lines.filter(
        (F.col("line_no") > 1) & (F.trim("line_text") != "")
    )
    fields = F.from_csv("line_text", "dt string, fl int, kWh string", CSV_OPTIONS)
    dt = F.col("dt")
    kwh = F.col("kWh").try_cast("double")
    return lines.select("id", F.inline(F.array(fields))).select(
        "id",
        F.when(
            ~is_bad_number(F.col("kWh"), kwh),
            F.coalesce(parse_slash_time(dt), parse_iso_time(dt)),
        ).alias("dt"),
        "fl",
        nan_to_null(kwh).alias("kwh"),
    )


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged table of hourly series for multiple meters."""
    return read_table(spark, path, schemas.SERIES)


def read_series_lines(
    spark: SparkSession, path: str, meters: DataFrame | None = None
) -> DataFrame:
    """Read hourly series ``.csv`` files as ``file_name``, ``id``, ``line_no`` and ``line_text``.

    If ``meters`` (a DataFrame with an ``id`` column) is given, other meters' files are pruned without being opened.
    """
    if meters is None:
        return _read_series_files(spark, path, all_files).lines
    id_filter = build_pruning_filter(
        meters.select(F.explode(F.array("id", short_name(F.col("id")))).alias("id"))
    )
    lines = _read_series_files(
        spark, path, lambda file_path: id_filter(meter_id_from_path(file_path))
    ).lines
    return join_lookup(lines, meters.select("id"), "left_semi")


def read_named_series_files(
    spark: SparkSession, path: str, file_names: DataFrame
) -> Lines:
    """Read the lines of series files whose ``file_name`` is in ``file_names``, skipping unreadable files."""
    name_filter = build_pruning_filter(file_names)
    lines, unreadable = _read_series_files(
        spark, path, lambda file_path: name_filter(file_name_of(file_path)), True
    )
    return Lines(
        join_lookup(lines, file_names, "left_semi", on="file_name"), unreadable
    )


def list_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every hourly series file, including empty files."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.SERIES_FILES).select("file_name")
    return list_top_level_files(spark, path)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read raw contract metadata as strings. CSV columns are selected by header name and may be in any order."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.METADATA)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=_must_read_whole(spark, path))
    return reader.csv(path).select(*schemas.METADATA.columns)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``.tar.zst`` archive, with its ``payload`` (Parquet) or ``location`` (files of any size)."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.SERIES_ARCHIVES)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.zst").load(path)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("archive_name"),
        F.col("_metadata.file_path").alias("location"),
    )


def _must_read_whole(spark: SparkSession, path: str) -> bool:
    """Check whether any quoted value spans multiple lines, which makes the CSV files non-splittable."""
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return (
        spark.read.text(path)
        .filter(F.col("value").contains('"') & (quote_count % 2 == 1))
        .count()
        > 0
    )


def _raise_if_half_written(spark: SparkSession, path: str) -> None:
    if Folder(spark, path).is_half_written():
        raise OSError(
            f"{path} is half-written; rerun the job that writes it, or wait until it has finished"
        )


def _read_series_files(
    spark: SparkSession,
    path: str,
    file_filter: FileFilter,
    skip_unreadable: bool = False,
) -> Lines:
    _raise_if_half_written(spark, path)
    if is_parquet_dataset(spark, path, schemas.SERIES):
        raise ValueError(f"{path} is a series table already, not a table of files")
    if is_parquet(path):
        return Lines(
            _lines_of_landed_files(read_parquet(spark, path, schemas.SERIES_FILES)), {}
        )
    lines, unreadable = read_meter_files(spark, path, file_filter, skip_unreadable)
    file_name = file_name_of(F.col("file_path")).alias("file_name")
    return Lines(lines.select(file_name, "id", "line_no", "line_text"), unreadable)


def _lines_of_landed_files(files: DataFrame) -> DataFrame:
    file_name = F.col("file_name")
    blocks = files.filter(
        file_name.endswith(".csv")
        & ~file_name.startswith(".")
        & (F.col("csv_text") != "")
    ).select(
        "file_name",
        F.substring_index(file_name, ".", 1).alias("id"),
        F.lit(1).cast("bigint").alias("first_line_no"),
        F.col("csv_text").alias("text"),
    )
    return explode_line_blocks(blocks)
