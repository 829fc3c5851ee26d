"""Format, parse and resolve candidate lines, which list a slot's conflicting entries for manual or automated review.

A line is ``dt;fl;n`` followed by ``type;in;out;dcm`` for each of its ``n`` entries, in arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.text import (
    NUMBER,
    format_slash_time,
    matches,
    parse_integer,
    parse_number,
    parse_slash_time,
)
from meterloom.layouts import FILE_TYPE
from meterloom.operators.relational import evaluate_once, join_lookup, with_rows_before
from meterloom.operators.settle import SLOT, settle
from meterloom.schemas import CANDIDATES
from meterloom.session import get_shuffle_partitions

LINE_WIDTH = 50

_HEAD_FIELDS = 3
_ENTRY_FIELDS = 4
_ENTRIES_PER_BLOCK = 10_000


def number_candidates(entries: DataFrame) -> DataFrame:
    """Add the slot's entry count ``n`` and an arrival-ordered row number ``entry_no`` to each distinct entry."""
    arrival_window = Window.partitionBy(*SLOT).orderBy("arrival")
    slot_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        "n": F.count("*").over(slot_window).cast("int"),
        "entry_no": F.row_number().over(arrival_window),
    }
    return entries.withColumns(new_columns).select(*CANDIDATES.columns)


def number_crowded_candidates(
    entries: DataFrame, block_size: int = _ENTRIES_PER_BLOCK
) -> DataFrame:
    """Number entries like ``number_candidates``, but in blocks of lines, for slots too large to sort in one task."""
    block = F.col("arrival").withField(
        "line_no", F.floor(F.col("arrival.line_no") / block_size)
    )
    numbered = with_rows_before(entries, SLOT, block, ["arrival"])
    counts = entries.groupBy(*SLOT).agg(F.count("*").cast("int").alias("n"))
    entry_no = (F.col("rows_before") + 1).cast("int")
    return (
        join_lookup(numbered, counts, on=list(SLOT))
        .withColumn("entry_no", entry_no)
        .select(*CANDIDATES.columns)
    )


def format_candidate_lines(
    candidates: DataFrame, width: int = LINE_WIDTH, block_size: int = _ENTRIES_PER_BLOCK
) -> DataFrame:
    """Format one ``line_text`` per slot, padded with empty fields to ``width`` and never truncated.

    Entries are sorted and formatted in blocks, so the final aggregation only concatenates one string per block.
    """

    def concat_ordered(order_col: str, text: Column) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(order_col, text.alias("text")))
        )
        return F.array_join(sorted_parts["text"], ";").alias("entries")

    numeric_fields = [
        _plain_number(F.col(name)) for name in ("energy_in", "energy_out", "dcm")
    ]
    slots = (
        candidates.groupBy(
            *SLOT, "n", F.floor(F.col("entry_no") / block_size).alias("block")
        )
        .agg(concat_ordered("entry_no", F.concat_ws(";", "file_type", *numeric_fields)))
        .groupBy(*SLOT, "n")
        .agg(concat_ordered("block", F.col("entries")))
    )
    fields = F.concat_ws(";", format_slash_time(F.col("dt")), "fl", "n", "entries")
    padding = F.repeat(F.lit(";"), width - _HEAD_FIELDS - _ENTRY_FIELDS * F.col("n"))
    return slots.select("id", "dt", "fl", F.concat(fields, padding).alias("line_text"))


def parse_candidate_lines(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into one row per entry, and each malformed line into one row with a null ``dt``."""
    split_lines = lines.select(
        "id", "line_no", F.split("line_text", ";").alias("fields")
    )
    with_headers = evaluate_once(
        split_lines,
        dt=parse_slash_time(F.get("fields", 0)),
        fl=parse_integer(F.get("fields", 1)),
        n=parse_integer(F.get("fields", 2)),
    )
    n = F.col("n")
    has_header = F.col("dt").isNotNull() & F.col("fl").isNotNull()
    has_valid_count = n.between(1, (F.size("fields") - _HEAD_FIELDS) / _ENTRY_FIELDS)
    body = F.concat_ws(
        ";", F.slice("fields", _HEAD_FIELDS + 1, n * _ENTRY_FIELDS), F.lit("")
    )
    # A possessive quantifier matches iteratively; a greedy one would recurse and overflow the stack on long lines.
    all_valid = matches(body, rf"(?:{FILE_TYPE};(?:(?:{NUMBER})?;){{3}})++")
    positions = F.when(
        has_header & has_valid_count, F.when(all_valid, F.sequence(F.lit(0), n - 1))
    )
    entries = with_headers.withColumn("arrival", F.explode_outer(positions))

    def get_entry_field(index: int) -> Column:
        return F.get("fields", _HEAD_FIELDS + _ENTRY_FIELDS * F.col("arrival") + index)

    return entries.select(
        "id",
        "line_no",
        F.when(F.col("arrival").isNotNull(), F.col("dt")).alias("dt"),
        "fl",
        get_entry_field(0).alias("file_type"),
        parse_number(get_entry_field(1)).alias("energy_in"),
        parse_number(get_entry_field(2)).alias("energy_out"),
        parse_number(get_entry_field(3)).alias("dcm"),
        "arrival",
    )


def resolve_candidate_lines(lines: DataFrame) -> DataFrame:
    """Resolve each line independently. A malformed line gets the rule ``malformed`` and a null ``n``.

    Lines are repartitioned by their unique key before being exploded, so resolving them needs no further shuffle.
    """
    entries = parse_candidate_lines(
        lines.repartition(get_shuffle_partitions(lines.sparkSession), "line_no", "id")
    )
    is_well_formed = F.col("dt").isNotNull()
    return settle(entries, slot=["line_no", "id", "dt", "fl"]).select(
        "id",
        "line_no",
        "dt",
        "fl",
        F.when(is_well_formed, F.col("n")).alias("n"),
        "kwh",
        F.when(is_well_formed, F.col("rule")).otherwise("malformed").alias("rule"),
    )


def settle_candidates(candidates: DataFrame) -> DataFrame:
    """Resolve a table with one row per entry. Output matches ``resolve_candidate_lines``, with a null ``line_no``."""
    resolved = settle(candidates.withColumnRenamed("entry_no", "arrival"))
    return resolved.select(
        "id",
        F.lit(None).cast("bigint").alias("line_no"),
        "dt",
        "fl",
        "n",
        "kwh",
        "rule",
    )


def _plain_number(value: Column) -> Column:
    """Format a number for ``parse_number``, with no exponent or trailing zeros. Null becomes an empty string."""
    return F.coalesce(
        F.call_function("format_number", value, F.lit("0." + "#" * 30)), F.lit("")
    )
