"""Resolve conflicting values that multiple files report for the same meter and hour.

A *slot* is the key (meter, standard time, DST flag), and an *entry* is one distinct reading for a slot. A slot
with a single entry takes its value (rule ``unique``). Otherwise the first file type in ``PRIORITY`` that is
present determines the result:

- a single entry of that type gives its value (``<type>_wins``);
- multiple entries of an averaged type give their mean, or null if any is null (``<type>_mean``);
- multiple entries of another type give the value with the lowest ``dcm``, with ties broken by earliest arrival.
  The rule is ``<type>_min``, ``<type>_mean`` if another entry has the same value, or ``error`` if there is no value.

If none of those types is present, all entries must agree (``equal_in``) or the slot is ``skipped``.

Every step is an aggregation with fixed-size state. Entries are never collected into a list, so a slot can have
any number of conflicting entries.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import month_start
from meterloom.functions.file_types import to_kwh
from meterloom.layouts import LAYOUTS
from meterloom.operators.relational import evaluate_once

# File types that take precedence, highest priority first, and those whose conflicting values are averaged.
PRIORITY = ("P5D", "F5D", "P1D", "A5D")
AVERAGED = ("P5D", "A5D")

# Rules counted in the audit, and rules that leave a slot without a reading.
AUDITED_RULES = (
    "unique",
    "p5d_wins",
    "p5d_mean",
    "f5d_wins",
    "f5d_min",
    "f5d_mean",
    "p1d_wins",
    "p1d_min",
    "p1d_mean",
    "a5d_wins",
    "a5d_mean",
    "equal_in",
    "skipped",
)
UNSETTLED_RULES = ("skipped", "error", "malformed")

# The timestamp comes first because these aggregations are sort-based, and timestamps compare much faster than long ids.
SLOT = ("dt", "id", "fl")
ENTRY = (*SLOT, "file_type", "energy_in", "energy_out", "dcm")
LINE_ORDER = ("file_name", "line_no")

_AVERAGED_TIERS = ", ".join(str(PRIORITY.index(name)) for name in AVERAGED)
_RESTATEMENT_TOLERANCE_KWH = 1e-9


def distinct_entries(
    readings: DataFrame, order: Sequence[str] = LINE_ORDER, in_place: bool = False
) -> DataFrame:
    """Deduplicate readings. ``arrival`` holds the ``order`` columns of each entry's first occurrence.

    Set ``in_place`` if the input is already partitioned by meter. There is then no shuffle for partial aggregation to
    reduce, and a window sorts the rows once, whereas the partial and final aggregates would each hold a sorted copy.
    """
    if in_place:
        numbered = readings.withColumn(
            "copy_no", F.row_number().over(Window.partitionBy(*ENTRY).orderBy(*order))
        )
        return numbered.filter(F.col("copy_no") == 1).select(
            *ENTRY, F.struct(*order).alias("arrival")
        )
    return readings.groupBy(*ENTRY).agg(F.min(F.struct(*order)).alias("arrival"))


def settle(entries: DataFrame, slot: Sequence[str] = SLOT) -> DataFrame:
    """Return one row per slot with its entry count ``n``, its settled ``kwh`` and the ``rule`` applied."""
    value_counts = entries.groupBy(*slot, "file_type", "energy_in").agg(
        F.count("*").alias("votes"), F.min(_rank_key()).alias("merit")
    )
    summaries = (
        _with_tier_and_kwh(value_counts)
        .groupBy(*slot)
        .agg(_slot_summary("energy_in", votes="votes").alias("tally"))
    )
    settled = evaluate_once(
        summaries,
        n=F.col("tally.n").cast("int"),
        kwh=_settled_value("tally"),
        rule=_settlement_rule("tally"),
    )
    return settled.drop("tally")


def usable_readings(settled: DataFrame) -> DataFrame:
    """Filter out slots that could not be settled. Slots settled to null are kept for later imputation."""
    return settled.filter(~F.col("rule").isin(*UNSETTLED_RULES))


def settle_values(entries: DataFrame) -> DataFrame:
    """Return the ``kwh`` of every usable slot. Omitting the rule avoids the per-value count that ``settle`` needs."""
    ranked = _with_tier_and_kwh(entries).withColumn("merit", _rank_key())
    summaries = ranked.groupBy(*SLOT).agg(_slot_summary("energy_in").alias("tally"))
    settled = evaluate_once(
        summaries, kwh=_settled_value("tally"), rule=_settlement_rule("tally")
    )
    return usable_readings(settled).select("id", "dt", "fl", "kwh")


def audit_resolution(settled: DataFrame) -> DataFrame:
    """Return each meter's slot count, maximum entries per slot, and number of slots per rule."""
    return settled.groupBy("id").agg(
        F.concat("id", F.lit(".csv")).alias("fname"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_entries"),
        F.count("*").alias("n_rows"),
        *[
            F.count_if(F.col("rule") == rule).alias(
                "n_unique" if rule == "unique" else rule
            )
            for rule in AUDITED_RULES
        ],
    )


def total_import_export(entries: DataFrame) -> DataFrame:
    """Settle imported and exported energy with the same rules, and sum both by meter and month."""
    ranked = _with_tier_and_kwh(entries).withColumn("merit", _rank_key())
    summaries = ranked.groupBy(*SLOT).agg(
        _slot_summary("energy_in").alias("used"),
        _slot_summary("energy_out").alias("fed_back"),
    )
    return summaries.groupBy("id", month_start(F.col("dt")).alias("month_start")).agg(
        F.count("*").alias("n_slots"),
        F.coalesce(F.sum(_settled_value("used")), F.lit(0.0)).alias("import_kwh"),
        F.coalesce(F.sum(_settled_value("fed_back")), F.lit(0.0)).alias("export_kwh"),
    )


def find_restatements(readings: DataFrame) -> DataFrame:
    """Return the slots whose value after all deliveries differs from the value of their first delivery alone.

    Each entry is settled twice in one aggregation: with all entries of its slot, and with those first received at
    the same time. A slot's earliest such group is exactly its first delivery. Joining that timestamp back to
    the entries instead would send every row of a skewed slot to a single task.
    """
    arrival = F.struct(*LINE_ORDER).alias("arrival")
    all_deliveries = F.lit(None).cast("timestamp_ntz").alias("received_at")
    entries = readings.groupBy(*ENTRY).agg(
        F.array(
            F.min(F.struct("received_at", arrival)),
            F.min(F.struct(all_deliveries, arrival)),
        ).alias("views")
    )
    settled = settle(
        entries.select(*ENTRY, F.inline("views")), slot=[*SLOT, "received_at"]
    )
    is_final = F.col("received_at").isNull()
    compared = settled.groupBy(*SLOT).agg(
        F.min("received_at").alias("first_received_at"),
        F.min_by("kwh", "received_at").alias("first_kwh"),
        F.min_by("rule", "received_at").alias("first_rule"),
        F.max(F.when(is_final, F.col("kwh"))).alias("final_kwh"),
        F.max(F.when(is_final, F.col("rule"))).alias("final_rule"),
    )
    first = F.col("first_kwh")
    final = F.col("final_kwh")
    is_changed = (first.isNull() != final.isNull()) | (
        F.abs(first - final) > _RESTATEMENT_TOLERANCE_KWH
    )
    return compared.filter(is_changed).select("id", *compared.drop("id").columns)


def _rank_key() -> Column:
    """Return the ascending sort key that ranks an entry within its file type, or null if it cannot be ranked."""
    is_ranked_type = F.col("file_type").isin(
        [name for name in PRIORITY if name not in AVERAGED]
    )
    return F.when(is_ranked_type & F.col("dcm").isNotNull(), F.struct("dcm", "arrival"))


def _with_tier_and_kwh(df: DataFrame) -> DataFrame:
    """Add ``tier`` (the file type's index in ``PRIORITY``, with unlisted types last) and each energy column in kWh."""
    file_type = F.col("file_type")
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {tier}" for tier, name in enumerate(PRIORITY)
    )
    energy_cols = [name for name in ("energy_in", "energy_out") if name in df.columns]
    return df.withColumns(
        {
            "tier": F.expr(f"CASE file_type {when_clauses} ELSE {len(PRIORITY)} END"),
            **{f"{name}_kwh": to_kwh(F.col(name), file_type) for name in energy_cols},
        }
    )


def _slot_summary(energy_col: str, votes: str = "1") -> Column:
    """Aggregate a slot into the struct that the settlement rules need, counting each row as ``votes`` entries.

    ``leader`` is the top-ranked row of the highest-priority tier. Among rows that cannot be ranked it is the one
    with the lowest value, nulls first. ``rivals`` holds the entry count per tier and ``totals`` the exact sum.
    """

    def sum_for_tier(tier: int, value: str) -> str:
        return f"sum({value}) FILTER (WHERE tier = {tier})"

    def sum_kwh(tier: int, name: str) -> str:
        # Decimals make the mean independent of row order. Spark does not round products at these precisions.
        exact_sum = sum_for_tier(
            tier,
            f"CAST({energy_col} AS decimal(22,12)) * CAST({votes} AS decimal(11,0))",
        )
        return f"CAST({exact_sum} AS decimal(34,12)) * {1 / Decimal(LAYOUTS[name].units_per_kwh)}"

    counts = ", ".join(sum_for_tier(tier, votes) for tier in range(len(PRIORITY)))
    totals = ", ".join(
        sum_kwh(tier, name) if name in AVERAGED else "NULL"
        for tier, name in enumerate(PRIORITY)
    )
    return F.expr(f"""struct(
        sum({votes}) AS n,
        min(struct(tier, merit IS NULL AS unranked, merit, {energy_col}_kwh AS kwh, {votes} AS votes)) AS leader,
        max({energy_col}_kwh) AS highest,
        array({counts}) AS rivals,
        array({totals}) AS totals
    )""")


def _settled_value(summary_col: str) -> Column:
    """Return the settled kWh from a ``_slot_summary`` column. The tier count is null for types outside ``PRIORITY``."""
    top_row = f"{summary_col}.leader"
    tier_count = f"get({summary_col}.rivals, {summary_col}.leader.tier)"
    return F.expr(f"""CASE
        WHEN {summary_col}.n = 1 OR {tier_count} = 1 OR {top_row}.kwh IS NULL THEN {top_row}.kwh
        WHEN {tier_count} IS NULL THEN if({top_row}.kwh = {summary_col}.highest, {top_row}.kwh, NULL)
        WHEN {top_row}.tier IN ({_AVERAGED_TIERS}) THEN double(get({summary_col}.totals, {top_row}.tier)) / {tier_count}
        WHEN NOT {top_row}.unranked THEN {top_row}.kwh
    END""")


def _settlement_rule(summary_col: str) -> Column:
    """Return the name of the rule that ``_settled_value`` applies."""
    top_row = f"{summary_col}.leader"
    tier_count = f"get({summary_col}.rivals, {summary_col}.leader.tier)"
    prefix = f"get(array({', '.join(repr(name.lower()) for name in PRIORITY)}), {top_row}.tier)"
    return F.expr(f"""CASE
        WHEN {summary_col}.n = 1 THEN 'unique'
        WHEN {tier_count} IS NULL THEN if({top_row}.kwh = {summary_col}.highest, 'equal_in', 'skipped')
        WHEN {tier_count} = 1 THEN {prefix} || '_wins'
        WHEN {top_row}.tier IN ({_AVERAGED_TIERS}) THEN {prefix} || '_mean'
        WHEN {top_row}.unranked OR {top_row}.kwh IS NULL THEN 'error'
        ELSE {prefix} || if({top_row}.votes = 1, '_min', '_mean')
    END""")
