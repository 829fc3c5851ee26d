"""Build hourly series from exchange files in a single job, as a full rebuild or an incremental update."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.config import JobConfig
from meterloom.operators.decode import check_lines, rejected_lines, valid_readings
from meterloom.operators.deliveries import (
    report_files,
    report_meters,
    with_unreadable_files,
)
from meterloom.operators.gaps import collapse_timestamps, fill_timestamps, outline_grids
from meterloom.operators.lineage import trace_lines
from meterloom.operators.meters import PerMeter, check_meters, with_grids
from meterloom.operators.quality import (
    best_row_per_hour,
    changed_hours,
    check_corrections,
)
from meterloom.operators.redelivery import with_related_files
from meterloom.operators.relational import as_table, join_lookup
from meterloom.operators.settle import (
    audit_resolution,
    distinct_entries,
    settle,
    settle_values,
    usable_readings,
)
from meterloom.plans.reports import (
    append_imputation_audit,
    append_resolution_audit,
    report_path,
    write_report,
)
from meterloom.plans.runs import Run, run_concurrently
from meterloom.plans.stages import split_files
from meterloom.schemas import SERIES, Dataset
from meterloom.sources.batches import BatchTable, KeyedTable
from meterloom.sources.readers import read_deliveries, read_readings, read_series
from meterloom.sources.record_store import RECORD_ORDER, RecordStore
from meterloom.sources.scratch import materialize
from meterloom.sources.text_files import Lines
from meterloom.sources.writers import cluster_by_meter, write_table

FAILED_METERS = Dataset("id string, status string, fault string")
CORRECTED_SERIES = Dataset(
    "id string, dt timestamp_ntz, kwh double, imp int, action string, merge_no bigint"
)


def build_series(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Decode all exchange files, resolve conflicts, fill gaps, and write the series by meter in time order.

    Appends to both audit tables and writes the ``files``, ``meters`` and ``quarantine`` reports.
    """
    run = Run(spark, config, "build_series", inputs=["exchange_files"])
    series = run_series_stages(run, config)
    run.finish()
    return series


def run_series_stages(run: Run, config: JobConfig) -> DataFrame:
    """Execute the stages of ``build_series`` within the given run.

    Across all outputs, the text is parsed once and the rows of non-skewed meters are shuffled once.
    """
    deliveries = read_deliveries(run.spark, config.path("exchange_files"))
    checked = run.table("checked_lines", check_lines(deliveries.lines))
    meters = run.table("checked_meters", check_meters(checked, lenient=config.lenient))
    settled = (
        PerMeter(meters)
        .split(valid_readings(checked))
        .map(lambda df: settle(distinct_entries(df)))
    )
    timestamps = settled.map(
        lambda df: collapse_timestamps(usable_readings(df), config.lenient)
    )
    file_report = with_unreadable_files(
        report_files(checked), deliveries.unreadable_files()
    )

    def write_meter_reports() -> None:
        outcomes = run.table(
            "outcomes", with_grids(meters, timestamps.map(outline_grids).union())
        )
        write_report(report_meters(outcomes), config, "meters")
        # Meters that fail decoding never reach imputation, so they are excluded from its audit.
        append_imputation_audit(
            outcomes.filter(~F.col("status").isin("bad_line", "no_entries")),
            config,
            run.number,
        )

    with settled.cached():
        run.steps(
            series=lambda: write_table(
                timestamps.map(fill_timestamps).union(), config.path("series"), SERIES
            ),
            meters=write_meter_reports,
            resolution_audit=lambda: append_resolution_audit(
                settled.map(audit_resolution).union(), config, run.number
            ),
            files=lambda: write_report(file_report, config, "files"),
            quarantine=lambda: write_report(
                rejected_lines(checked), config, "quarantine"
            ),
        )
    return read_series(run.spark, config.path("series"))


def quarantine_lines(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the ``quarantine`` report: every exchange line that cannot be decoded, with the reason.

    The ``unreadable_files`` report lists the files that were skipped.
    """
    return write_report(
        rejected_lines(check_lines(_read_and_report(spark, config).lines)),
        config,
        "quarantine",
    )


def trace_deliveries(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the ``line_fates`` lineage report: whether each delivered line reached the series, or where it was dropped.

    The ``unreadable_files`` report lists the files that were skipped.
    """
    checked = check_lines(_read_and_report(spark, config).lines)
    return write_report(trace_lines(checked, config.lenient), config, "line_fates")


def series_store(spark: SparkSession, config: JobConfig) -> KeyedTable:
    """Return the series table that ``load_deliveries`` maintains. A batch is numbered by the last load it includes."""
    return KeyedTable(spark, config.path("series_store"), SERIES, key=["id"])


def load_deliveries(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Ingest new exchange files into the record store and rebuild the series of the affected meters.

    A meter that now fails has its series deleted and is listed in the ``failed_meters`` report. The rows of all
    other meters are unchanged. Returns the full series table.
    """
    store = RecordStore(spark, config)
    _rebuild_stale_meters(spark, config, store)
    split_files(spark, config)
    _rebuild_stale_meters(spark, config, store)
    return series_store(spark, config).current()


def withdraw_files(
    spark: SparkSession, config: JobConfig, files: DataFrame | Sequence[str]
) -> DataFrame:
    """Remove faulty files, and all files that duplicate their readings, from the record store and the series.

    ``files`` is a list of names or a DataFrame with a ``file_name`` column; names that were never stored are ignored.
    Later loads never restore a withdrawn file. Meters left without a series are listed in the ``failed_meters``
    report. Returns the full series table, with ``rebuilt`` set to true for the affected meters.
    """
    store = RecordStore(spark, config)
    known_files = store.ever_held().select("file_name").distinct()
    faulty = materialize(
        as_table(spark, files, "file_name").join(known_files, "file_name", "left_semi"),
        "faulty-files",
    )
    withdrawn = materialize(
        with_related_files(faulty, valid_readings(store.ever_checked())),
        "withdrawn-files",
    )
    store.withdraw(withdrawn)
    _rebuild_stale_meters(spark, config, store)
    affected_meters = store.meters_in_files(withdrawn).withColumn(
        "rebuilt", F.lit(True)
    )
    return join_lookup(
        series_store(spark, config).current(), affected_meters, "left"
    ).fillna(False, "rebuilt")


def export_series(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the series that ``load_deliveries`` maintains to the series table, which downstream jobs read."""
    return write_table(
        cluster_by_meter(series_store(spark, config).current(), "dt"),
        config.path("series"),
        SERIES,
    )


def apply_corrections(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Upsert settled readings into the corrected series, which is initialized with one row per hour of the series.

    Only new and changed hours are written. Conflicting and off-hour readings go to the ``set_aside_readings``
    report. Returns the full table, with the ``action`` that this merge took on each row.
    """
    table = KeyedTable(
        spark, config.path("corrected_series"), CORRECTED_SERIES, key=["dt", "id"]
    )
    if table.last_batch() is None:
        published = best_row_per_hour(read_series(spark, config.path("series")))
        table.upsert(
            published.withColumns({"action": F.lit("unchanged"), "merge_no": F.lit(0)}),
            batch=0,
        )

    merge_no = table.last_batch() + 1
    corrections = materialize(
        check_corrections(read_readings(spark, config.path("readings"))), "corrections"
    )
    changes = changed_hours(table.current(), corrections).withColumn(
        "merge_no", F.lit(merge_no)
    )
    run_concurrently(
        spark,
        lambda: table.upsert(changes, merge_no),
        lambda: write_report(
            corrections.filter(F.col("problem").isNotNull()),
            config,
            "set_aside_readings",
        ),
    )
    action = F.when(F.col("merge_no") == merge_no, F.col("action")).otherwise(
        "unchanged"
    )
    return table.current().select("id", "dt", "kwh", "imp", action.alias("action"))


def _read_and_report(spark: SparkSession, config: JobConfig) -> Lines:
    deliveries = read_deliveries(spark, config.path("exchange_files"))
    write_report(deliveries.unreadable_files(), config, "unreadable_files")
    return deliveries


def _rebuild_stale_meters(
    spark: SparkSession, config: JobConfig, store: RecordStore
) -> None:
    """Rebuild, from their full history, the meters affected by loads not yet applied to the series table."""
    table = series_store(spark, config)
    last_applied = table.last_batch()
    pending_loads = [
        load for load in store.loads() if last_applied is None or load > last_applied
    ]
    if not pending_loads:
        return
    affected_meters = materialize(
        store.meters_changed_by(pending_loads), "concerned-meters"
    )

    def settle_and_collapse(readings: DataFrame, in_place: bool = False) -> DataFrame:
        return collapse_timestamps(
            settle_values(distinct_entries(readings, RECORD_ORDER, in_place)),
            config.lenient,
        )

    checked = store.checked(None if last_applied is None else affected_meters)
    # Records of unaffected meters are dropped along with those of failed meters, to avoid joining all records twice.
    meters = check_meters(checked, RECORD_ORDER, config.lenient)
    meters = meters.join(
        affected_meters.withColumn("concerned", F.lit(True)), "id", "left"
    )
    status = F.when(F.col("concerned"), F.col("status")).otherwise("unchanged")
    meters = materialize(
        meters.withColumn("status", status).drop("concerned"), "checked-meters"
    )
    # A task needs two buffers at once: it holds its sorted records while grouping by timestamp, and later its
    # sorted gap-filling rows while sorting by hour.
    readings = PerMeter(meters, buffers=2).split(valid_readings(checked))
    with readings.map(
        lambda df: settle_and_collapse(df, in_place=True),
        for_flooded=settle_and_collapse,
    ).cached() as timestamps:
        outcomes = affected_meters.join(
            with_grids(meters, timestamps.map(outline_grids).union()), "id", "left"
        )
        failed = outcomes.fillna("no_records", "status").filter(
            F.col("status") != "processed"
        )
        failure_log = BatchTable(
            spark, report_path(config, "failed_meters"), FAILED_METERS
        )
        failed = failure_log.write(
            failed.withColumn("fault", F.col("first_fault.reason")), pending_loads[-1]
        )
        table.upsert(
            timestamps.map(fill_timestamps).union(), pending_loads[-1], replacing=failed
        )
