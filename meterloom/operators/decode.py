"""Decode exchange lines and stored records of all eight layouts in one pass, without a shuffle.

Validation never drops rows. It adds a ``reason`` column, null for valid rows, so that readings, quarantined
rows and reports all come from the same pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import to_standard_time
from meterloom.functions.file_types import get_layout, to_kwh, type_from_file_name
from meterloom.functions.text import (
    empty_to_null,
    is_bad_number,
    parse_integer,
    parse_number,
    parse_slash_time,
)
from meterloom.operators.relational import evaluate_once

# Errors that make all of a meter's readings unreliable. Other errors reject only the affected line.
FATAL_REASONS = ("bad_flag", "bad_time", "bad_number")

_NUMBERS = ("energy_in", "energy_out", "dcm")


def extract_meter_id(line_text: Column) -> Column:
    """Return the untrimmed text before the first semicolon, or null if it is empty."""
    return empty_to_null(F.substring_index(line_text, ";", 1))


def split_records(lines: DataFrame) -> DataFrame:
    """Convert lines from accepted files into per-meter records, tagged with their file name and type.

    Lines are not parsed, so malformed and duplicate lines are retained. Only lines without an id are dropped.
    """
    tagged = evaluate_once(
        lines,
        id=extract_meter_id(F.col("line_text")),
        file_type=type_from_file_name(F.col("file_name")),
    )
    return tagged.filter(
        F.col("id").isNotNull() & F.col("file_type").isNotNull()
    ).select(
        "id",
        F.col("file_name").alias("original_file"),
        "line_no",
        "file_type",
        F.concat_ws(";", "file_name", "file_type", "line_text").alias("record"),
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Decode exchange lines into ``id``, ``file_type``, ``dt``, ``fl``, both energy values, ``dcm`` and ``reason``.

    ``dt`` is in standard time, and energy values keep their source unit. ``line_text`` is retained only for invalid
    lines from accepted files. Lines from other files have a null ``file_type`` and the reason ``unknown_type``.
    """
    tokenized = lines.withColumns(
        {
            "file_type": type_from_file_name(F.col("file_name")),
            "_fields": _split_fields(F.col("line_text")),
        }
    )
    is_accepted = F.col("file_type").isNotNull()
    decoded = _decode(
        tokenized.withColumn(
            "id", F.when(is_accepted, empty_to_null(F.get("_fields", 0)))
        ),
        offset=0,
    )
    return decoded.withColumn(
        "line_text",
        F.when(is_accepted & F.col("reason").isNotNull(), F.col("line_text")),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode stored records (``file;type;line``) like ``check_lines``, using the stored ``id`` as the meter id."""
    # File names can contain semicolons, so skip the name by its length when original_file is available.
    record_body = F.substr(
        "record", F.coalesce(F.length("original_file"), F.lit(0)) + 1
    )
    tokenized = records.withColumn("_fields", _split_fields(record_body)).drop("record")
    return _decode(tokenized.withColumn("file_type", F.get("_fields", 1)), offset=2)


def valid_readings(decoded: DataFrame) -> DataFrame:
    """Filter ``check_lines`` or ``decode_records`` output to valid rows and add consumption as ``kwh``."""
    valid = decoded.filter(F.col("reason").isNull()).drop("reason", "line_text")
    return valid.withColumn("kwh", to_kwh(F.col("energy_in"), F.col("file_type")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Return one reading per valid exchange line, without deduplicating."""
    return valid_readings(check_lines(lines))


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return invalid lines from accepted files with their location, first validation error and raw text."""
    rejected = decoded.filter(F.col("reason") != "unknown_type")
    return rejected.select("file_name", "line_no", "id", "reason", "line_text")


def _split_fields(text: Column) -> Column:
    return F.split(F.rtrim(text), ";")


def _decode(rows: DataFrame, offset: int) -> DataFrame:
    """Parse ``_fields`` using the layout for ``file_type``. The exchange line starts at field index ``offset``."""
    layout = F.col("_layout")
    field_names = ("time", "flag", *_NUMBERS)
    raw_fields = {name: F.col(f"_{name}") for name in field_names}
    extracted = rows.withColumn("_layout", get_layout(F.col("file_type"))).withColumns(
        {f"_{name}": F.get("_fields", layout[name] + offset) for name in field_names}
    )
    parsed = evaluate_once(
        extracted,
        _local_time=parse_slash_time(raw_fields["time"], layout["has_seconds"]),
        fl=parse_integer(raw_fields["flag"]),
        **{name: parse_number(raw_fields[name]) for name in _NUMBERS},
    )
    invalid_in, invalid_out, invalid_dcm = (
        is_bad_number(raw_fields[name], F.col(name)) for name in _NUMBERS
    )
    reason = (
        F.when(layout.isNull(), "unknown_type")
        .when(F.col("id").isNull(), "blank_id")
        .when(raw_fields["energy_out"].isNull(), "short_line")
        .when(F.col("fl").isNull(), "bad_flag")
        .when(F.col("_local_time").isNull(), "bad_time")
        .when(invalid_in | invalid_out | invalid_dcm, "bad_number")
    )
    return parsed.select(
        *rows.drop("_fields").columns,
        to_standard_time(F.col("_local_time"), F.col("fl")).alias("dt"),
        "fl",
        *_NUMBERS,
        reason.alias("reason"),
    )
