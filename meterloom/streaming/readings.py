"""Streaming jobs over hourly readings. Each stores its tables and its checkpoint in one ``folder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.operators.cohort import attach_terms, filter_to_study_period
from meterloom.operators.gaps import impute_series
from meterloom.operators.quality import gaps_between, reported_spans
from meterloom.operators.screening import daily_totals, zero_run_alerts
from meterloom.schemas import FEATURES, SERIES, STUDY_READINGS, Dataset
from meterloom.sources.batches import BatchTable, KeyedTable, MeterHistory
from meterloom.streaming.feed import process_available_batches

DAYS = Dataset(
    "id string, reading_date date, n_readings bigint, kwh_day double, zero_day boolean"
)
ALERTS = Dataset(
    "id string, n_runs int, longest_run int, first_date date, last_date date"
)
REPORTED_SPANS = Dataset("id string, first_dt timestamp_ntz, last_dt timestamp_ntz")
GAPS = Dataset(
    "id string, first_missing timestamp_ntz, last_missing timestamp_ntz, n_hours bigint"
)


def maintain_series(
    readings: DataFrame, folder: str, lenient: bool = False
) -> DataFrame:
    """Rebuild the imputed series of each meter with new readings, dropping it for as long as imputation fails.

    A single late reading can shift a meter's time grid or change its mean, so the whole series is replaced.
    """
    spark = readings.sparkSession
    history = MeterHistory(spark, f"{folder}/readings", STUDY_READINGS)
    series = KeyedTable(spark, f"{folder}/series", SERIES, key=["id"])

    def rebuild_series(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history.write(batch_df, batch_id)
        meter_ids = _meters_in(new_df)
        prior_df = history.of_meters(
            meter_ids, history.batches(before=batch_id)
        ).select(*new_df.columns)
        series.upsert(
            impute_series(new_df.union(prior_df), lenient),
            batch_id,
            replacing=meter_ids,
        )

    process_available_batches(readings, folder, rebuild_series)
    return series.current()


def maintain_daily_totals(
    readings: DataFrame, folder: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Keep each meter's daily total in Spark's state store, and upsert the days that change."""
    days = _days_table(readings, folder)
    process_available_batches(
        daily_totals(readings, study), folder, days.upsert, mode="update"
    )
    return days.current()


def maintain_zero_run_alerts(
    readings: DataFrame, folder: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Insert, update or delete the zero-run alert of each meter whose zero days change.

    Spark's state store holds all daily totals. Only the few current or former zero days are also written
    to a table, so a batch never rereads the other days.
    """
    days = _days_table(readings, folder)
    alerts = KeyedTable(readings.sparkSession, f"{folder}/alerts", ALERTS, key=["id"])

    def update_alerts(changed_days: DataFrame, batch_id: int) -> None:
        prior_zeros = (
            days.current(before=batch_id)
            .filter("zero_day")
            .select(*days.key, F.lit(True).alias("was_zero"))
        )
        updates = changed_days.join(prior_zeros, days.key, "left").filter(
            F.col("zero_day") | F.col("was_zero")
        )
        meter_ids = _meters_in(days.upsert(updates, batch_id))
        meter_days = days.current().join(meter_ids, "id", "left_semi")
        alerts.upsert(zero_run_alerts(meter_days, study), batch_id, replacing=meter_ids)

    process_available_batches(
        daily_totals(readings, study), folder, update_alerts, mode="update"
    )
    return alerts.current()


def maintain_cohort_readings(
    readings: DataFrame, cohort: DataFrame, folder: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Append a fixed cohort's incoming readings within the study period, enriched with contract terms."""
    table = BatchTable(readings.sparkSession, f"{folder}/cohort_readings", FEATURES)

    # Join per micro-batch rather than on the stream, so that adaptive query execution can split a skewed meter.
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(attach_terms(batch_df, cohort), batch_id)

    process_available_batches(
        filter_to_study_period(readings, study), folder, append_batch
    )
    return table.rows()


def maintain_reporting_gaps(readings: DataFrame, folder: str) -> DataFrame:
    """Add, split and close each meter's reporting gaps as readings arrive.

    Only contiguous spans are stored, not individual readings, so the state grows only with the number of gaps.
    """
    spark = readings.sparkSession
    spans = KeyedTable(spark, f"{folder}/stretches", REPORTED_SPANS, key=["id"])
    gaps = KeyedTable(spark, f"{folder}/gaps", GAPS, key=["id"])

    def update_gaps(batch_df: DataFrame, batch_id: int) -> None:
        prior_spans = spans.current(before=batch_id).join(
            _meters_in(batch_df), "id", "left_semi"
        )
        merged_spans = spans.upsert(reported_spans(batch_df, prior_spans), batch_id)
        gaps.upsert(
            gaps_between(merged_spans), batch_id, replacing=_meters_in(merged_spans)
        )

    process_available_batches(
        readings.filter(F.col("kwh").isNotNull()), folder, update_gaps
    )
    return gaps.current()


def _days_table(stream: DataFrame, folder: str) -> KeyedTable:
    return KeyedTable(
        stream.sparkSession, f"{folder}/days", DAYS, key=["reading_date", "id"]
    )


def _meters_in(df: DataFrame) -> DataFrame:
    return df.select("id").distinct()
