"""Time-of-use periods for the 2.0TD household access tariff."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.clock import is_weekend

PERIODS = ("peak", "shoulder", "valley")

# Local hours on working days, for mainland Spain and the islands. All other hours are in the shoulder period.
PEAK_HOURS = (10, 11, 12, 13, 18, 19, 20, 21)
VALLEY_HOURS = (0, 1, 2, 3, 4, 5, 6, 7)

# National holidays as (month, day). Like weekends, these are in the valley (off-peak) period all day.
VALLEY_HOLIDAYS = (
    (1, 1),
    (1, 6),
    (5, 1),
    (8, 15),
    (10, 12),
    (11, 1),
    (12, 6),
    (12, 8),
    (12, 25),
)


def tariff_period(local_time: Column) -> Column:
    """Map a local timestamp to one of the tariff ``PERIODS``."""
    date = local_time.cast("date")
    hour = F.hour(local_time)
    is_holiday = (F.month(date) * 100 + F.dayofmonth(date)).isin(
        [month * 100 + day for month, day in VALLEY_HOLIDAYS]
    )
    return (
        F.when(is_weekend(date) | is_holiday | hour.isin(*VALLEY_HOURS), "valley")
        .when(hour.isin(*PEAK_HOURS), "peak")
        .otherwise("shoulder")
    )
