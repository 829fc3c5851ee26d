"""Streaming jobs that incrementally maintain tables matching the batch operators' output over all rows so far.

Late readings are always accepted, so there are no watermarks. Writes are idempotent: each micro-batch is written
under its batch ID and overwritten on retry, so a restarted job neither loses nor duplicates rows.
"""
