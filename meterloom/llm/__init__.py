"""Operators for preparing training data from a web crawl: filtering, deduplication, decontamination and packing.

Each module implements one operator that takes and returns DataFrames. Operators read only the columns listed in
their docstrings, so other columns can have any name. ``queries`` applies each operator to a landed table.
"""
