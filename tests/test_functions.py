import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.functions import clock, energy, tariff, text
from meterloom.functions.file_types import type_from_file_name
from tests.builders import make_df, hour


def evaluate_column_function(spark, function, data_type, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.select("x", function(F.col("x"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "valid", "invalid"),
    [
        (
            text.parse_integer,
            {"7": 7, "-007": -7},
            ["", "1.0", "+1", " 1", "1\n", "1234567890", "٣"],
        ),
        (
            text.parse_number,
            {"250": 250.0, "-0.25": -0.25},
            ["", "3,45", "4.6 kW", ".5", "5.", "1e3", "NaN"],
        ),
        (
            text.parse_slash_time,
            {
                "2021/03/28 02:30": datetime(2021, 3, 28, 2, 30),
                "2021/6/1 1:5": datetime(2021, 6, 1, 1, 5),
            },
            [
                "2021/06/01 24:00",
                "2021/02/30 01:00",
                "2021/06/01 01:00:00",
                "0000/01/01 00:00",
                "2021/06/01",
            ],
        ),
        (
            text.parse_iso_time,
            {"2021-03-28T02:00:00.5": datetime(2021, 3, 28, 2, 0, 0, 500000)},
            [
                "2021-6-1 01:00:00",
                "2021-06-01 01:00",
                "2021-06-01 01:00:60",
                "2021-06-01 01:00:00Z",
            ],
        ),
        (
            text.parse_mixed_date,
            {
                "15/3/2019": date(2019, 3, 15),
                "2019-3-15": date(2019, 3, 15),
                "31/12/9999": date(9999, 12, 31),
            },
            [
                "NA",
                "2022-06",
                "2022/06/15",
                "15-06-2022",
                "31/02/2022",
                "15/06/22",
                "20220615",
            ],
        ),
        (
            type_from_file_name,
            {"P1D_a.12": "P1D", "P1_.0": "P1", "RF5D_a_b.c.0": "RF5D"},
            ["P5D_a.csv", "p5d_a.0", "P2D_a.0", "P5D.0", "P5D_a.0.tmp", "XP5D_a.0"],
        ),
    ],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(
    spark, set_conf, function, valid, invalid, ansi
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, function, "string", expected) == expected


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Madrid", "America/Los_Angeles", "Asia/Kolkata"]
)
def test_civil_time_matches_zoneinfo_in_any_session_time_zone(spark, set_conf, zone):
    set_conf({"spark.sql.session.timeZone": zone})
    timestamps = [hour(offset, datetime(2021, 3, 1)) for offset in range(24 * 260)]
    local_times = {
        ts: ts.replace(tzinfo=timezone(timedelta(hours=1))).astimezone(
            ZoneInfo("Europe/Madrid")
        )
        for ts in timestamps
    }

    def build_time_attributes(dt):
        return F.struct(
            clock.summer_flag(dt), clock.civil_date(dt), clock.time_in_week(dt)
        )

    assert evaluate_column_function(
        spark, build_time_attributes, "timestamp_ntz", timestamps
    ) == {
        ts: (
            int(bool(local_ts.dst())),
            local_ts.date(),
            timedelta(days=ts.weekday(), hours=ts.hour),
        )
        for ts, local_ts in local_times.items()
    }


def test_dst_transition_days_have_23_and_25_hours(spark):
    expected = {
        date(2021, 3, 27): 24,
        date(2021, 3, 28): 23,
        date(2021, 10, 31): 25,
        date(2021, 11, 1): 24,
    }
    assert (
        evaluate_column_function(spark, clock.civil_day_hours, "date", expected)
        == expected
    )


def test_tariff_periods_respect_civil_time_weekends_and_holidays(spark):
    expected = {
        datetime(2022, 1, 11, 7): "valley",
        datetime(2022, 1, 11, 9): "shoulder",
        datetime(2022, 1, 11, 10): "peak",
        datetime(2022, 1, 11, 23): "shoulder",
        datetime(2021, 6, 8, 9): "peak",
        datetime(2021, 6, 8, 23): "valley",
        datetime(2021, 6, 12, 11): "valley",
        datetime(2021, 10, 12, 11): "valley",
    }

    def get_tariff_period(dt):
        return tariff.tariff_period(clock.civil_time(dt))

    assert (
        evaluate_column_function(spark, get_tariff_period, "timestamp_ntz", expected)
        == expected
    )


def test_rounding_matches_numpy_on_ties(spark):
    rng = random.Random(0)
    means = {
        (rng.randrange(3000) / 1000 + rng.randrange(3000) / 1000) / 2
        for _ in range(5000)
    }
    assert evaluate_column_function(spark, energy.round_to_wh, "double", means) == {
        mean: np.round(mean, 3) for mean in means
    }


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(0)
    values = [Decimal(rng.randrange(-(10**6), 10**8)) / 10**6 for _ in range(5000)]
    df = make_df(spark, "kwh double", [(float(value),) for value in values] + [(None,)])
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(
            energy.exact_sum(F.col("kwh"))
        ).first()[0] == float(sum(values))
