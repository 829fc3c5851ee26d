"""Batch jobs. Each takes a session and a ``JobConfig``, writes its outputs and reports, and returns its result."""
