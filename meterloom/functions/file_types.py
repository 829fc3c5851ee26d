"""File type detection, layout lookup and unit conversion for exchange files."""

import json
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.text import matches
from meterloom.layouts import ACCEPTED_NAME, LAYOUT_DDL, LAYOUTS


def type_from_file_name(name: Column) -> Column:
    """Extract the file type prefix, or return null if the name does not match ``ACCEPTED_NAME``."""
    return F.when(matches(name, ACCEPTED_NAME), F.substring_index(name, "_", 1))


def get_layout(file_type: Column) -> Column:
    """Return the file type's ``Layout`` as a struct, or null if unknown. Spark constant-folds the lookup map."""
    layouts_json = json.dumps(
        {name: asdict(layout) for name, layout in LAYOUTS.items()}
    )
    return F.from_json(F.lit(layouts_json), f"map<string, struct<{LAYOUT_DDL}>>")[
        file_type
    ]


def to_kwh(energy: Column, file_type: Column) -> Column:
    """Convert energy from the unit of its file type to kWh."""
    return energy / get_layout(file_type)["units_per_kwh"]
