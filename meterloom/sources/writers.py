"""Write tables and per-meter files. A write only ever overwrites the output of a previous run.

Spark commits a write's files only after all its tasks have finished, so an interrupted job leaves no partial output.
Per-meter files on a mounted disk appear one by one instead, and the readers reject their folder until it is complete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.functions.text import format_slash_time
from meterloom.schemas import Dataset
from meterloom.session import get_shuffle_partitions
from meterloom.sources.folder import Folder
from meterloom.sources.meter_files import folder_name, store_long_ids, write_in_tasks
from meterloom.sources.readers import CSV_OPTIONS, is_parquet, read_table

# Regardless of cluster defaults, overwrite all partitions and write a _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_parquet(df: DataFrame, path: str, folders_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet, optionally partitioned by ``folders_by``, and read it back."""
    _overwrite_writer(df, path).parquet(path, partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, dataset: Dataset) -> DataFrame:
    """Write a dataset as Parquet or as CSV with a header, depending on ``path``, and read it back."""
    if is_parquet(path):
        return write_parquet(df.select(*dataset.columns), path)
    text_df = df.select(
        *[
            F.col(name).cast("string").alias(header)
            for name, header in dataset.csv_header.items()
        ]
    )
    _overwrite_writer(text_df, path).options(**CSV_OPTIONS).csv(path)
    return read_table(df.sparkSession, path, dataset)


def cluster_by_meter(df: DataFrame, *order: str) -> DataFrame:
    """Cluster rows by meter and sort them by ``order``, so that Parquet statistics enable data skipping.

    Adaptive query execution sizes the files and splits a skewed meter across several of them.
    """
    return df.hint("rebalance", "id").sortWithinPartitions("id", *order)


def partition_in_order(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows by meter and ``order`` for a per-meter export, so a large meter can span several tasks.

    Opening a file costs more than writing its rows, so the partition count is fixed rather than coalesced
    according to data size.
    """
    return df.repartitionByRange(get_shuffle_partitions(df.sparkSession), "id", *order)


def write_series_files(series: DataFrame, path: str, in_place: bool = False) -> None:
    """Export each meter's series in time order as CSV with the header ``index,fl,kWh,imp``.

    ``in_place`` says that each meter is in one partition already, or was spread by ``spread_in_order``.
    """
    export_df = series.select(
        *[
            F.col(name).alias(header)
            for name, header in schemas.SERIES.csv_header.items()
        ]
    )
    _write_by_meter(export_df, path, ["index"], export_df.drop("id").columns, in_place)


def write_reading_files(readings: DataFrame, path: str) -> None:
    """Export each meter's settled readings in ``line_no`` order as CSV with the header ``dt,fl,kWh``."""
    export_df = readings.select(
        "id",
        "line_no",
        format_slash_time(F.col("dt")).alias("dt"),
        "fl",
        F.col("kwh").alias("kWh"),
    )
    _write_by_meter(export_df, path, ["line_no", "dt", "fl"], ["dt", "fl", "kWh"])


def write_candidate_files(lines: DataFrame, path: str, in_place: bool = False) -> None:
    """Export each meter's candidate lines in time order as headerless text."""
    _write_by_meter(lines, path, ["dt", "fl"], ["line_text"], in_place)


def write_record_files(records: DataFrame, path: str, order: Sequence[str]) -> None:
    """Export each meter's records in the given order as headerless text."""
    _write_by_meter(records, path, order, ["record"])


def _write_by_meter(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    columns: Sequence[str],
    in_place: bool = False,
) -> None:
    """Write one ``id=<id>`` partition per meter: a single column as plain text, or timestamps and numbers as CSV.

    On a mounted disk the tasks write the files directly, because Spark's writer may spawn a process per file and
    folder, and the driver then moves them serially. Spark's writer still clears the output and marks it as complete.
    """
    if is_parquet(path):
        raise ValueError(
            f"{path} would be read back as Parquet, but this export writes text files"
        )
    export_df = (df if in_place else partition_in_order(df, *order)).withColumn(
        "id", folder_name(F.col("id"))
    )
    text_df = export_df.sortWithinPartitions("id", *order).select(
        *[F.col(c).cast("string") for c in columns], "id"
    )
    folder = Folder(df.sparkSession, path)
    is_csv = len(columns) > 1
    if folder.uri().startswith("file:"):
        line = F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in columns])
        lines = text_df.select("id", F.concat(line, F.lit("\n")).alias("text"))
        header, extension = (",".join(columns) + "\n", "csv") if is_csv else ("", "txt")
        text_df = write_in_tasks(lines, folder, header, extension)
    writer = _overwrite_writer(text_df, path).partitionBy("id").options(**CSV_OPTIONS)
    writer.save(path, format="csv" if is_csv else "text")
    store_long_ids(df, path)


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    if not Folder(df.sparkSession, path).is_replaceable():
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run"
        )
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)
