"""Clean supply contracts, track their changes, and join readings to the contract in force."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import month_start
from meterloom.functions.text import (
    empty_to_null,
    na_to_null,
    parse_mixed_date,
    parse_number,
)
from meterloom.operators.meters import PerMeter
from meterloom.operators.relational import (
    can_broadcast,
    join_lookup,
    merge_spans,
    nulls_last,
)
from meterloom.sources.scratch import materialize

# Contract attributes other than dates. The "tarriff" spelling matches the published tables.
PROFILE = ("cnae", "postal_code", "p1_kw", "tarriff")
TERMS = ("start_date", "end_date", *PROFILE)
POWER_COLUMNS = ("p1_kw", "p2_kw", "p3_kw", "p4_kw", "p5_kw", "p6_kw")

_METER_MONTH = ["id", "_month"]
# A row of daily contract terms is several times wider than a reading row.
_DAYS_PER_TASK = 200_000


def clean_metadata(
    raw: DataFrame, all_periods: bool = False, pad_postal_codes: bool = False
) -> DataFrame:
    """Rename and parse raw metadata columns, keeping every row. Unparseable values become null.

    ``all_periods`` keeps the contracted power of all six tariff periods instead of only the first.
    ``pad_postal_codes`` restores the leading zero of four-character postal codes.
    """
    postal_code = na_to_null(F.col("codigo_postal"))
    if pad_postal_codes:
        postal_code = F.when(
            F.length(postal_code) == 4, F.lpad(postal_code, 5, "0")
        ).otherwise(postal_code)
    power_cols = POWER_COLUMNS if all_periods else POWER_COLUMNS[:1]
    return raw.select(
        empty_to_null(F.col("cups")).alias("id"),
        parse_mixed_date(F.col("fecha_alta")).alias("start_date"),
        parse_mixed_date(F.col("fecha_baja")).alias("end_date"),
        na_to_null(F.col("cnae")).alias("cnae"),
        postal_code.alias("postal_code"),
        *[parse_number(F.col(name)).alias(name) for name in power_cols],
        na_to_null(F.col("tarifa_atr")).alias("tarriff"),
    )


def standardize_metadata(
    raw: DataFrame, all_periods: bool = False, pad_postal_codes: bool = False
) -> DataFrame:
    """Apply ``clean_metadata`` and deduplicate the result."""
    return clean_metadata(raw, all_periods, pad_postal_codes).distinct()


def merge_coverage_spans(contracts: DataFrame) -> DataFrame:
    """Merge each meter's overlapping and adjacent contracts into continuous coverage spans.

    Contracts with a null meter id, a null start date or reversed dates are ignored. Open-ended spans have a
    null ``span_end``.
    """
    start = F.col("start_date")
    end = F.coalesce("end_date", _open_end_sentinel())
    valid_contracts = contracts.filter(F.col("id").isNotNull() & (start <= end))
    spans = merge_spans(
        valid_contracts, ["id"], start, end, step=F.lit(1), n_contracts=F.lit(1)
    )
    span_end = F.nullif("span_end", _open_end_sentinel())
    return spans.select(
        "id",
        "span_no",
        "span_start",
        span_end.alias("span_end"),
        (F.datediff(span_end, "span_start") + 1).cast("bigint").alias("span_days"),
        "n_contracts",
    )


def find_profile_changes(contracts: DataFrame) -> DataFrame:
    """Return one row per contract whose profile differs from the meter's previous contract.

    Contracts with identical dates are ranked within their own group. Only the last row of each group enters
    the per-meter window, where it becomes the predecessor of the next group's first contract.
    """
    valid_contracts = contracts.filter(
        F.col("id").isNotNull() & F.col("start_date").isNotNull()
    ).select(
        "id",
        F.struct("start_date", *nulls_last("end_date")).alias("dates"),
        F.struct(*nulls_last(*PROFILE)).alias("new"),
    )
    by_profile = Window.partitionBy("id", "dates").orderBy("new")
    by_dates = Window.partitionBy("id").orderBy("dates")
    ranked = valid_contracts.withColumns(
        {"place": F.row_number().over(by_profile), "old": F.lag("new").over(by_profile)}
    )
    last_per_group = ranked.withColumn(
        "is_last", F.lead("id").over(by_profile).isNull()
    ).filter("is_last")
    predecessors = last_per_group.select(
        "id",
        "dates",
        (F.sum("place").over(by_dates) - F.col("place")).alias("n_earlier"),
        F.lag("new").over(by_dates).alias("last_earlier"),
    )
    with_previous = ranked.join(predecessors, ["id", "dates"]).withColumn(
        "old", F.coalesce("old", "last_earlier")
    )

    changed_fields = [
        F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), name)
        for name in PROFILE
    ]
    changes = with_previous.filter(F.col("old").isNotNull()).select(
        "id",
        (F.col("n_earlier") + F.col("place")).cast("int").alias("contract_no"),
        "dates.start_date",
        F.concat_ws(",", *changed_fields).alias("changed"),
        F.col("old.p1_kw").alias("old_p1_kw"),
        "new.p1_kw",
        F.col("old.tarriff").alias("old_tarriff"),
        "new.tarriff",
    )
    return changes.filter(F.col("changed") != "")


def attach_contract_in_force(
    readings: DataFrame, contracts: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Enrich each reading with the number of contracts in force on its date and the terms of the latest one.

    Overlaps are resolved once per meter and day, so readings need only an equi-join on those two keys. This
    distributes a skewed meter across its days and avoids join fan-out, regardless of its contract count. If the
    readings were derived from a ``source`` table, each meter's date range is computed from it, which is cheaper.

    Unless the input is small enough to broadcast, non-skewed meters are joined by month, with partitions sized
    by row count. Each meter-month stays in one partition, allowing partial aggregation before a later shuffle.
    Partition sizing also counts contract days, since a single small row can explode into years of daily rows.
    """
    source = readings if source is None else source
    date_ranges = source.groupBy("id").agg(
        F.min("dt").cast("date").alias("first_day"),
        F.max("dt").cast("date").alias("last_day"),
    )
    periods = _clip_contract_periods(contracts, date_ranges)
    keyed_readings = readings.withColumns(
        {"day": F.col("dt").cast("date"), "_month": month_start(F.col("dt"))}
    )

    if can_broadcast(source.count()):
        joined = _join_days(keyed_readings, _resolve_daily_terms(periods))
    else:
        per_meter = PerMeter.of_all(source)
        periods = materialize(periods, "contract-periods")
        n_days = periods.agg(F.sum(F.datediff("last", "first") + 1)).first()[0] or 0
        n_tasks = max(per_meter.tasks, n_days // _DAYS_PER_TASK)
        terms = _resolve_daily_terms(periods, n_tasks)
        parts = per_meter.split_all(keyed_readings, by=_METER_MONTH)
        joined = parts.map(
            lambda df: _join_months(df, terms, n_tasks),
            lambda df: _join_days(df, terms),
        ).union()
    return joined.select(
        *readings.columns,
        F.coalesce("n_in_force", F.lit(0)).alias("n_in_force"),
        *TERMS,
    )


def _join_days(df: DataFrame, terms: DataFrame) -> DataFrame:
    return join_lookup(df, terms, "left", on=["id", "day"])


def _join_months(df: DataFrame, terms: DataFrame, n_tasks: int) -> DataFrame:
    """Join ``_resolve_daily_terms`` output by ``day``, using a map of at most 31 days per meter and ``_month``.

    With a shuffle hash join, each task holds only its own partition of the maps and ``df`` needs no sort.
    """
    terms_by_day = F.map_from_entries(
        F.collect_list(F.struct("day", F.struct("n_in_force", *TERMS)))
    )
    by_month = terms.withColumn("_month", month_start(F.col("day"))).repartition(
        n_tasks, *_METER_MONTH
    )
    lookup = by_month.groupBy(*_METER_MONTH).agg(terms_by_day.alias("_days"))
    joined = join_lookup(
        df.repartition(n_tasks, *_METER_MONTH),
        lookup.hint("shuffle_hash"),
        "left",
        on=_METER_MONTH,
    )
    return joined.withColumn("_terms", F.try_element_at("_days", F.col("day"))).select(
        *df.columns, "_terms.*"
    )


def _clip_contract_periods(contracts: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Clip contracts to each meter's reading date range and aggregate those with the same clipped period."""
    sort_key = F.struct(
        F.col("start_date").isNull().alias("open_start"),
        (-F.unix_date("start_date")).alias("later_start"),
        (-F.unix_date("end_date")).alias("later_end"),
        *nulls_last(*PROFILE),
        "start_date",
        "end_date",
    )
    start = F.greatest("start_date", "first_day")
    end = F.least("end_date", "last_day")
    return (
        join_lookup(contracts, date_ranges)
        .filter(start <= end)
        .groupBy("id", start.alias("first"), end.alias("last"))
        .agg(F.count("*").alias("n"), F.min(sort_key).alias("newest"))
    )


def _resolve_daily_terms(periods: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return the number of contracts in force and the latest contract's terms for each meter and day.

    ``n_tasks`` sets the partition count. If it is None, Spark chooses.
    """
    daily = periods.withColumn("day", F.explode(F.sequence("first", "last")))
    return (
        (daily if n_tasks is None else daily.repartition(n_tasks, "id", "day"))
        .groupBy("id", "day")
        .agg(
            F.sum("n").cast("int").alias("n_in_force"), F.min("newest").alias("newest")
        )
        .select("id", "day", "n_in_force", *[f"newest.{name}" for name in TERMS])
    )


def _open_end_sentinel() -> Column:
    """Return the sentinel end date for open-ended contracts: one day after the maximum valid contract date."""
    return F.date_add(F.lit("9999-12-31").cast("date"), 1)
