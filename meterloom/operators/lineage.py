"""Trace the lineage of each input line through decoding, settlement and gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import time_in_hour
from meterloom.operators.decode import valid_readings
from meterloom.operators.gaps import collapse_timestamps, outline_grids
from meterloom.operators.meters import MeterParts, PerMeter, check_meters
from meterloom.operators.relational import join_meters
from meterloom.operators.settle import (
    AVERAGED,
    ENTRY,
    LINE_ORDER,
    PRIORITY,
    SLOT,
    distinct_entries,
    settle,
    usable_readings,
)
from meterloom.sources.scratch import cached_on_disk, materialize


def trace_lines(checked: DataFrame, lenient: bool = False) -> DataFrame:
    """Return each checked line's ``fate``, plus ``id`` and ``dt`` for valid lines. The first match applies:

    - ``ignored``: its file is not accepted;
    - ``invalid``: it cannot be decoded;
    - ``meter_failed``: no series is produced for its meter;
    - ``repeat``: it duplicates an earlier line's entry;
    - ``no_value``: its slot settles to null or is not settled;
    - ``outranked``: another file type, or a higher-ranked entry of the same type, takes precedence in its slot;
    - ``conflict``: its timestamp has a different value under another flag;
    - ``off_grid``: its timestamp is not aligned with the series' hourly grid;
    - ``used``.

    Non-skewed meters' lines are shuffled by meter twice: for settlement, and to match them to the resolutions.
    Skewed meters' lines feed several aggregations, so they are extracted in one pass with the undecoded lines.
    """
    checked = materialize(checked.drop("received_at", "line_text"), "checked-lines")
    meters = materialize(check_meters(checked, lenient=lenient), "checked-meters")
    all_meters = PerMeter(meters.withColumn("status", F.lit("processed")))
    is_undecoded = F.col("reason").isNotNull()
    with cached_on_disk(
        checked.filter(is_undecoded | F.col("id").isin(all_meters.flooded))
    ) as skewed_or_undecoded:
        readings = [
            valid_readings(lines).select(*LINE_ORDER, *ENTRY)
            for lines in (checked, skewed_or_undecoded)
        ]
        grids, resolutions = _materialize_grids_and_resolutions(
            _split_from_tables(PerMeter(meters), *readings), lenient
        )
        combined = _split_from_tables(
            all_meters,
            *[
                lines.unionByName(resolutions, allowMissingColumns=True)
                for lines in readings
            ]
        )
        decoded = _resolve_line_outcomes(combined).map(
            lambda df: _assign_fates(df, grids)
        )
        other_outcomes = skewed_or_undecoded.filter(is_undecoded).select(
            *LINE_ORDER,
            F.when(F.col("reason") == "unknown_type", "ignored")
            .otherwise("invalid")
            .alias("fate")
        )
        if decoded.flooded is not None:
            other_outcomes = materialize(
                decoded.flooded.unionByName(other_outcomes, allowMissingColumns=True),
                "fates-apart",
            )
    return decoded.ordinary.unionByName(other_outcomes, allowMissingColumns=True)


def _split_from_tables(
    meters: PerMeter, non_skewed_df: DataFrame, skewed_df: DataFrame
) -> MeterParts:
    """Split like ``PerMeter.split``, but read each part from its own table, which may also contain other meters."""
    return MeterParts(
        meters.split(non_skewed_df).ordinary, meters.split(skewed_df).flooded
    )


def _materialize_grids_and_resolutions(
    readings: MeterParts, lenient: bool
) -> tuple[DataFrame, DataFrame]:
    """Settle the readings, then materialize each processed meter's ``first_dt`` and the ``_resolutions``."""
    entries = readings.map(
        lambda df: distinct_entries(df, in_place=True), for_flooded=distinct_entries
    )
    with entries.map(settle).cached() as settled:
        timestamps = settled.map(
            lambda df: collapse_timestamps(usable_readings(df), lenient)
        )
        grid_summaries = timestamps.map(outline_grids).union()
        grids = materialize(
            grid_summaries.filter(F.col("status") == "processed").select(
                "id", "first_dt"
            ),
            "grids",
        )
        return grids, materialize(
            _resolutions(settled.union(), timestamps.union()), "verdicts"
        )


def _resolutions(settled: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the slots and timestamps where an entry may be dropped.

    ``verdict`` is ``no_value`` or the settlement rule for a slot, and ``conflict`` for a timestamp.
    """
    is_null = F.col("kwh").isNull()
    resolution = F.when(is_null, "no_value").otherwise(F.col("rule")).alias("verdict")
    slots = settled.filter((F.col("n") > 1) | is_null).select(*SLOT, resolution)
    conflicts = timestamps.filter(F.col("kind") == "conflict").select(
        "id", "dt", F.col("kind").alias("verdict")
    )
    return slots.unionByName(conflicts, allowMissingColumns=True)


def _resolve_line_outcomes(parts: MeterParts) -> MeterParts:
    """Label each line ``stands`` or with its drop reason, given the union of valid lines and ``_resolutions``."""
    position = F.struct(*LINE_ORDER)
    file_type = F.col("file_type")
    resolution = F.col("verdict")
    priority = F.array_position(F.lit(list(PRIORITY)), file_type)
    is_ranked = (
        file_type.isin([name for name in PRIORITY if name not in AVERAGED])
        & F.col("dcm").isNotNull()
    )
    rank_key = F.when(
        is_ranked, F.struct(priority.alias("tier"), "dcm", position.alias("place"))
    )
    annotated = parts.with_group_values(
        {
            ENTRY: {"first_copy": F.min(position)},
            SLOT: {"best": F.min(rank_key), "slot_verdict": F.max(resolution)},
            ("dt", "id"): {"in_conflict": F.max(resolution == "conflict")},
        }
    )
    selected_type = F.upper(F.substring_index("slot_verdict", "_", 1))
    is_other_type_selected = selected_type.isin(*PRIORITY) & (
        selected_type != file_type
    )
    is_lower_ranked = (priority == F.col("best.tier")) & (
        position != F.col("best.place")
    )
    outcome = (
        F.when(position != F.col("first_copy"), "repeat")
        .when(F.col("slot_verdict") == "no_value", "no_value")
        .when(is_other_type_selected | is_lower_ranked, "outranked")
        .when(F.col("in_conflict"), "conflict")
        .otherwise("stands")
        .alias("outcome")
    )
    return annotated.map(
        lambda df: df.filter(file_type.isNotNull()).select(
            *LINE_ORDER, "id", "dt", outcome
        )
    )


def _assign_fates(outcomes: DataFrame, grids: DataFrame) -> DataFrame:
    final_outcome = (
        F.when(F.col("first_dt").isNull(), "meter_failed")
        .when(F.col("outcome") != "stands", F.col("outcome"))
        .when(time_in_hour(F.col("dt")) != time_in_hour(F.col("first_dt")), "off_grid")
        .otherwise("used")
    )
    return join_meters(outcomes, grids, "left").select(
        *LINE_ORDER, "id", "dt", final_outcome.alias("fate")
    )
