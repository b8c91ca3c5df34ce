"""Batch jobs that write tables to an output directory.

Every output is a :class:`~footfall.sources.VersionedTable` that ``load_table`` can read by name.
All jobs are idempotent: rerunning one, even after an interruption, produces the same rows.
"""
