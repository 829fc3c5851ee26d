"""Registry of all predefined queries by name, used by the CLI."""

from inspect import getmembers, isfunction

from meterloom.queries import (
    consumption,
    contracts,
    deliveries,
    households,
    learning,
    metering,
    published,
    streams,
)

QUERIES = {
    name: query
    for module in (
        metering,
        deliveries,
        published,
        contracts,
        households,
        consumption,
        streams,
        learning,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
