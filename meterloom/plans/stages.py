"""The four metering stages as separate jobs, each writing per-meter files for manual inspection.

Run in order, they produce the same series as ``plans.series.build_series``, which skips those files. A stage whose
output path ends in ``.parquet`` writes a single table instead, which scales better to millions of meters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.config import JobConfig
from meterloom.operators.candidates import (
    format_candidate_lines,
    number_candidates,
    number_crowded_candidates,
    resolve_candidate_lines,
    settle_candidates,
)
from meterloom.operators.decode import decode_records, split_records, valid_readings
from meterloom.operators.deliveries import (
    count_lines,
    summarize_files,
    with_unreadable_files,
)
from meterloom.operators.gaps import collapse_timestamps, fill_timestamps, outline_grids
from meterloom.operators.meters import MeterParts, PerMeter, check_meters
from meterloom.operators.relational import MAX_LISTED_VALUES, build_pruning_filter
from meterloom.operators.settle import (
    UNSETTLED_RULES,
    audit_resolution,
    distinct_entries,
    usable_readings,
)
from meterloom.plans.reports import (
    append_imputation_audit,
    append_resolution_audit,
    report_path,
    write_report,
)
from meterloom.plans.runs import new_run_number, run_concurrently
from meterloom.schemas import CANDIDATES, READINGS, SERIES, Dataset
from meterloom.sources.batches import BatchTable
from meterloom.sources.readers import (
    is_parquet_dataset,
    is_parquet,
    list_versions,
    read_deliveries,
    read_meter_lines,
    read_readings,
    read_table,
)
from meterloom.sources.record_store import RECORD_ORDER, RecordStore
from meterloom.sources.scratch import materialize
from meterloom.sources.text_files import file_name_of
from meterloom.sources.writers import (
    cluster_by_meter,
    partition_in_order,
    write_candidate_files,
    write_reading_files,
    write_record_files,
    write_series_files,
    write_table,
)

FILE_LOG = Dataset("file_name string, status string, n_lines bigint, reason string")


def split_files(
    spark: SparkSession, config: JobConfig, files_per_load: int = MAX_LISTED_VALUES
) -> DataFrame:
    """Ingest the lines of new and changed exchange files into the record store, and return all its loaded records.

    A file with the same name, size and modification time as a loaded one is not opened. Every other file is appended
    to the ``file_log`` report as processed, failed or ignored. Unreadable files are retried on the next run.
    """
    path = config.path("exchange_files")
    store = RecordStore(spark, config)
    file_log = BatchTable(spark, report_path(config, "file_log"), FILE_LOG)

    def load_batch(versions: DataFrame) -> None:
        is_pending = build_pruning_filter(versions.select("source"))
        load_number = store.next_load()
        deliveries = read_deliveries(
            spark, path, lambda file_path: is_pending(file_name_of(file_path))
        )
        unreadable = deliveries.unreadable_files()
        line_counts = count_lines(deliveries.lines)
        run_concurrently(
            spark,
            lambda: store.append(split_records(deliveries.lines), line_counts),
            lambda: file_log.write(
                with_unreadable_files(summarize_files(line_counts), unreadable),
                load_number,
            ),
        )
        store.sources.write(
            versions.join(
                unreadable, F.col("source") == F.col("file_name"), "left_anti"
            ),
            load_number,
        )

    pending_files = materialize(
        list_versions(spark, path).subtract(store.sources.rows()), "waiting-files"
    )
    while (
        last_source := pending_files.orderBy("source")
        .limit(files_per_load)
        .agg(F.max("source"))
        .first()[0]
    ):
        load_batch(pending_files.filter(F.col("source") <= last_source))
        pending_files = pending_files.filter(F.col("source") > last_source)
    return store.loaded_records()


def export_records(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Export the record store as one text file per meter, in arrival order."""
    records = RecordStore(spark, config).read()
    write_record_files(records, config.path("exported_records"), RECORD_ORDER)
    return records


def build_candidates(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Decode the stored records and write each meter's candidate lines. Returns one row per entry.

    The ``meter_log`` report lists every meter as processed or failed, with its first error.
    """
    checked = materialize(
        decode_records(RecordStore(spark, config).read()), "checked-records"
    )
    meters = write_report(
        check_meters(checked, RECORD_ORDER, config.lenient), config, "meter_log"
    )
    entries = (
        PerMeter(meters)
        .split(valid_readings(checked))
        .map(lambda df: distinct_entries(df, RECORD_ORDER))
    )
    candidates = entries.map(number_candidates, number_crowded_candidates)
    path = config.path("candidates")
    if is_parquet(path):
        return write_table(
            candidates.union().sortWithinPartitions("id", "dt"), path, CANDIDATES
        )
    with candidates.cached() as candidates:
        write_candidate_files(
            _partition_for_export(candidates.map(format_candidate_lines), "dt", "fl"),
            path,
            in_place=True,
        )
        return materialize(candidates.union(), "candidates")


def resolve_candidates(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Settle every candidate line, write each meter's readings and append the resolution audit.

    The ``unsettled_lines`` report lists the lines that are malformed or could not be settled.
    """
    settled = materialize(_settle_stored_candidates(spark, config), "settled-lines")
    path = config.path("readings")
    readings = usable_readings(settled).drop("n")
    unsettled = settled.filter(F.col("rule").isin(*UNSETTLED_RULES)).select(
        "id", "line_no", "dt", "fl", "rule"
    )

    def write_readings() -> None:
        if is_parquet(path):
            write_table(cluster_by_meter(readings, "dt"), path, READINGS)
        else:
            write_reading_files(readings, path)

    run_concurrently(
        spark,
        write_readings,
        lambda: write_report(unsettled, config, "unsettled_lines"),
        lambda: append_resolution_audit(
            audit_resolution(settled), config, new_run_number()
        ),
    )
    return readings


def impute_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Fill the gaps in the settled readings, write each meter's series and append the imputation audit.

    The ``unfilled_meters`` report lists the meters for which no series is produced, with the reason.
    """
    readings = read_readings(spark, config.path("readings"))
    path = config.path("series_files")
    timestamps = (
        PerMeter.of_all(readings)
        .split(readings)
        .map(lambda df: collapse_timestamps(df, config.lenient))
    )

    def write_series() -> DataFrame:
        if is_parquet(path):
            return write_table(timestamps.map(fill_timestamps).union(), path, SERIES)
        with timestamps.map(fill_timestamps).cached() as series:
            write_series_files(_partition_for_export(series, "dt"), path, in_place=True)
            return materialize(series.union(), "series")

    def write_meter_reports() -> None:
        grids = materialize(timestamps.map(outline_grids).union(), "grids")
        write_report(
            grids.filter(F.col("status") != "processed").select("id", "status"),
            config,
            "unfilled_meters",
        )
        append_imputation_audit(grids, config, new_run_number())

    with timestamps.cached():
        return run_concurrently(spark, write_series, write_meter_reports)[0]


def audit_candidates(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Append the resolution audit without writing any readings. Returns this run's rows."""
    return append_resolution_audit(
        audit_resolution(_settle_stored_candidates(spark, config)),
        config,
        new_run_number(),
    )


def audit_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Append the imputation audit without building any series. Returns this run's rows."""
    timestamps = collapse_timestamps(
        read_readings(spark, config.path("readings")), config.lenient
    )
    return append_imputation_audit(outline_grids(timestamps), config, new_run_number())


def _settle_stored_candidates(spark: SparkSession, config: JobConfig) -> DataFrame:
    path = config.path("candidates")
    if not is_parquet_dataset(spark, path, CANDIDATES):
        return resolve_candidate_lines(read_meter_lines(spark, path))
    candidates = read_table(spark, path, CANDIDATES)
    return PerMeter.of_all(candidates).apply(candidates, settle_candidates)


def _partition_for_export(parts: MeterParts, *sort_cols: str) -> DataFrame:
    """Shuffle only skewed meters, splitting them into ordered partitions. Other meters keep their partitioning."""
    return parts.map(
        lambda non_skewed: non_skewed,
        lambda skewed: partition_in_order(skewed, *sort_cols),
    ).union()
