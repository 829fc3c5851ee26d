"""Record layouts for the eight exchange file types delivered by distributors."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Zero-based field positions in a ``;``-delimited line. Field 0 is the meter id.

    ``flag`` is 1 when ``time`` is in DST. ``dcm`` is the measurement method code; lower is better.
    """

    time: int
    flag: int
    energy_in: int
    energy_out: int
    dcm: int | None
    has_seconds: bool
    units_per_kwh: int


LAYOUT_DDL = "time int, flag int, energy_in int, energy_out int, dcm int, has_seconds boolean, units_per_kwh int"

# Field positions, time format and energy unit (Wh or kWh) of each file type.
LAYOUTS = {
    "A5D": Layout(
        time=1,
        flag=2,
        energy_in=3,
        energy_out=4,
        dcm=9,
        has_seconds=False,
        units_per_kwh=1000,
    ),
    "B5D": Layout(
        time=1,
        flag=2,
        energy_in=3,
        energy_out=4,
        dcm=9,
        has_seconds=False,
        units_per_kwh=1000,
    ),
    "F5D": Layout(
        time=1,
        flag=2,
        energy_in=3,
        energy_out=4,
        dcm=9,
        has_seconds=False,
        units_per_kwh=1000,
    ),
    "P5D": Layout(
        time=1,
        flag=2,
        energy_in=3,
        energy_out=4,
        dcm=None,
        has_seconds=False,
        units_per_kwh=1000,
    ),
    "RF5D": Layout(
        time=1,
        flag=2,
        energy_in=3,
        energy_out=4,
        dcm=9,
        has_seconds=False,
        units_per_kwh=1000,
    ),
    "F1": Layout(
        time=2,
        flag=3,
        energy_in=4,
        energy_out=5,
        dcm=12,
        has_seconds=True,
        units_per_kwh=1,
    ),
    "P1": Layout(
        time=2,
        flag=3,
        energy_in=4,
        energy_out=6,
        dcm=20,
        has_seconds=True,
        units_per_kwh=1,
    ),
    "P1D": Layout(
        time=2,
        flag=3,
        energy_in=4,
        energy_out=6,
        dcm=20,
        has_seconds=True,
        units_per_kwh=1,
    ),
}

# Regex matching any supported file type.
FILE_TYPE = f"(?:{'|'.join(LAYOUTS)})"

# Regex for valid file names: <type>_<any text>.<digits>, e.g. F5D_5000_9410_20210626.0.
ACCEPTED_NAME = rf"{FILE_TYPE}_.*\.[0-9]+"
