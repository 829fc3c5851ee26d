"""Storage-agnostic DataFrame transformations.

The data can be heavily skewed: one meter id may account for a third of all rows. Rows are therefore first aggregated
on a key that includes the timestamp, which combines duplicates before the shuffle and distributes the hot meter
across all tasks. Per-meter windows run only after that, when partition size is bounded by the date range rather
than the input size. When a job has per-meter line counts, ``meters.PerMeter`` skips most of these shuffles for
non-skewed meters.
"""
