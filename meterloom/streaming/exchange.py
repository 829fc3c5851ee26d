"""Streaming jobs over exchange lines. Each stores its tables and its checkpoint in one ``folder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import start_of_day, month_start
from meterloom.operators.decode import (
    check_lines,
    decode_lines,
    rejected_lines,
    split_records,
    valid_readings,
)
from meterloom.operators.deliveries import summarize_files
from meterloom.operators.meters import PerMeter, apply_per_meter
from meterloom.operators.relational import MAX_BROADCAST_KEYS
from meterloom.operators.settle import ENTRY, LINE_ORDER, SLOT, distinct_entries, settle
from meterloom.schemas import ENTRIES, SETTLED, Dataset
from meterloom.sources.batches import BatchTable, KeyedTable
from meterloom.sources.record_store import RecordStore
from meterloom.sources.scratch import materialize
from meterloom.streaming.feed import process_available_batches, with_line_numbers

IGNORED_FILES = Dataset("file_name string, n_lines bigint")
QUARANTINE = Dataset(
    "file_name string, line_no bigint, id string, reason string, line_text string"
)
ENTRIES_WITH_SOURCE = Dataset(
    f"{ENTRIES.ddl}, file_name string, line_no bigint, month date"
)


def maintain_records(lines: DataFrame, store: RecordStore, folder: str) -> DataFrame:
    """Append incoming records to a store and log the ignored files.

    The store assigns its own load IDs and deduplicates records, so batch loads may alternate with the stream.
    """
    ignored_files = BatchTable(
        lines.sparkSession, f"{folder}/ignored_files", IGNORED_FILES
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(split_records(with_line_numbers(batch_df)))
        ignored_files.write(
            summarize_files(batch_df).filter(F.col("status") == "ignored"), batch_id
        )

    process_available_batches(lines, folder, append_batch)
    return store.loaded_records()


def maintain_entries(lines: DataFrame, folder: str) -> DataFrame:
    """Append new entries, drop duplicates however late they arrive, and quarantine invalid lines.

    Deduplication uses the stored table, so no state is kept in memory between batches. A batch is compared
    only with earlier batches, so it writes the same entries when retried after a failure.
    """
    entries = BatchTable(lines.sparkSession, f"{folder}/entries", ENTRIES)
    quarantine = BatchTable(lines.sparkSession, f"{folder}/quarantine", QUARANTINE)

    def get_new_entries(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*ENTRY)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked = materialize(
            check_lines(with_line_numbers(batch_df)).drop("received_at"),
            "checked-lines",
        )
        combined = _with_history(
            valid_readings(checked).select(*ENTRIES.columns),
            entries.rows(before=batch_id),
        )
        entries.write(apply_per_meter(combined, get_new_entries), batch_id)
        quarantine.write(rejected_lines(checked), batch_id)

    process_available_batches(lines, folder, append_batch)
    return entries.rows()


def maintain_settled_readings(lines: DataFrame, folder: str) -> DataFrame:
    """Recompute and upsert the settled reading of each slot that incoming lines can affect, using all entries so far.

    A line can affect its slot only if it is the first occurrence of its entry, ordered by file name and line number.
    """
    spark = lines.sparkSession
    history = BatchTable(spark, f"{folder}/entries", ENTRIES_WITH_SOURCE)
    settled = KeyedTable(spark, f"{folder}/settled", SETTLED, key=list(SLOT))

    def settle_revised_slots(entries: DataFrame) -> DataFrame:
        revised = entries.filter("is_revised").withColumn(
            "arrival", F.col("arrival").dropFields("is_new")
        )
        return settle(revised).sortWithinPartitions("id", "dt")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(with_line_numbers(batch_df)).withColumn(
            "month", month_start(F.col("dt"))
        )
        new_entries = history.write(decoded, batch_id)
        # Collect the batch's months (one row each) so that the history scan can skip all other months.
        months = [row.month for row in new_entries.select("month").distinct().collect()]
        df = _with_history(
            new_entries,
            history.rows(before=batch_id).filter(F.col("month").isin(months)),
        )
        entries = (
            PerMeter.of_all(df)
            .split(df)
            .map(lambda part: distinct_entries(part, (*LINE_ORDER, "is_new")))
        )
        flagged = entries.with_group_values(
            {SLOT: {"is_revised": F.max("arrival.is_new")}}
        )
        settled.upsert(flagged.map(settle_revised_slots).union(), batch_id)

    process_available_batches(lines, folder, upsert_batch)
    return settled.current()


def _with_history(new_df: DataFrame, history: DataFrame) -> DataFrame:
    """Union a stored batch, flagged ``is_new``, with at least the history rows that match it on meter and month."""
    dt, month = F.col("dt"), F.col("month")
    join_key = F.xxhash64("id", month_start(dt))
    batch_keys = materialize(
        new_df.select(
            join_key.alias("hash"), month_start(dt).alias("month")
        ).distinct(),
        "months",
    )
    n_keys, *epoch_days = batch_keys.agg(
        F.count("*"), F.unix_date(F.min(month)), F.unix_date(F.max(month))
    ).first()
    min_month, max_month = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in epoch_days
    )
    prior_df = history.filter(
        (dt >= start_of_day(min_month))
        & (dt < start_of_day(F.add_months(max_month, 1)))
    )
    if n_keys <= MAX_BROADCAST_KEYS:
        prior_df = prior_df.join(
            F.broadcast(batch_keys.select("hash")),
            join_key == F.col("hash"),
            "left_semi",
        )
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        prior_df.withColumn("is_new", F.lit(False))
    )
