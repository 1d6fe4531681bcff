"""Removing repeated copies of a line.

The raw tables repeat some rows whole: rows that share a ``line_id`` (or a
``request_id``) are equal in every column.  Any column computed from such a
row is therefore equal across its copies too, so one ``distinct()`` over the
computed columns keeps exactly one row per key.

``distinct()`` plans as a hash aggregate whose grouping keys may be strings
or arrays, with map-side partial aggregation: copies that meet in one task
collapse before the shuffle, so even a key copied millions of times sends one
row per task.  ``dropDuplicates(key)`` would instead carry the other columns
in ``first()`` buffers, which for strings and arrays forces a sort-based
aggregate over every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per set of whole-row copies."""
    return df.distinct()
