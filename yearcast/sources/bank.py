"""Ingest of bank-marketing export lines.

Each export line is ``;``-separated with quoted text fields; every export file
starts with a header line whose first field is ``"age"`` (quotes included),
and headers may recur anywhere.  Quotes do not protect a ``;`` -- the line is
split first and quotes are deleted afterwards, so a ``;`` inside a quoted job
shifts the later fields.

A non-header line is valid when it has at least six fields, field 1 is an
integer literal and field 6 with its quotes removed is one.  The typed row is
``line_id, age, job, marital, education, balance``; text fields keep case,
blanks and Unicode, only double quotes are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.operators.dedupe import drop_copies

HEADER_MARKER = '"age"'
SEPARATOR = ";"
BANK_FIELDS = 17
ATTRIBUTES = {"job": 1, "marital": 2, "education": 3}
LOW_CHARACTERS = "".join(map(chr, range(0x21)))

REASON_EMPTY = "empty"
REASON_SHORT = "short"
REASON_BAD_AGE = "bad_age"
REASON_BAD_BALANCE = "bad_balance"


def plain_text(field: Column) -> Column:
    """The field without double quotes and outer blanks, in lower case."""
    return F.lower(F.btrim(T.strip_quotes(field), F.lit(LOW_CHARACTERS)))


def parse_bank_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_header``, ``reason`` and the typed columns to raw bank lines.

    ``reason`` is null for valid data lines and for headers; for invalid data
    lines it is ``'empty'``, ``'short'`` (fewer than six fields), ``'bad_age'``
    or ``'bad_balance'``, checked in that order.
    """
    value = F.col(value_col)
    p = lines.withColumn("_f", T.split_keep(value, SEPARATOR))
    f = F.col("_f")
    balance_text = T.strip_quotes(F.get(f, 5))
    p = p.withColumn("is_header", F.get(f, 0) == F.lit(HEADER_MARKER))
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(T.is_blank(value), F.lit(REASON_EMPTY))
        .when(F.size(f) < 6, F.lit(REASON_SHORT))
        .when(~T.is_int_literal(F.get(f, 0)), F.lit(REASON_BAD_AGE))
        .when(~T.is_int_literal(balance_text), F.lit(REASON_BAD_BALANCE))
    )
    p = p.withColumn("reason", reason)
    valid = ~F.col("is_header") & F.col("reason").isNull()
    return (
        p.withColumn("is_valid", valid)
        .withColumn("age", F.when(valid, F.get(f, 0).try_cast("int")))
        .withColumn("job", F.when(valid, T.strip_quotes(F.get(f, 1))))
        .withColumn("marital", F.when(valid, T.strip_quotes(F.get(f, 2))))
        .withColumn("education", F.when(valid, T.strip_quotes(F.get(f, 3))))
        .withColumn("balance", F.when(valid, balance_text.try_cast("int")))
        .drop("_f")
    )


TYPED_COLUMNS = ("age", "job", "marital", "education", "balance")


def typed_bank(lines: DataFrame, columns: Sequence[str] = TYPED_COLUMNS) -> DataFrame:
    """``line_id`` and ``columns`` of valid bank rows, each line_id once; headers are dropped anywhere."""
    return (
        parse_bank_lines(lines.select("line_id", "value"))
        .where(F.col("is_valid"))
        .select("line_id", *columns)
        .transform(drop_copies)
    )


def bank_quarantine(lines: DataFrame) -> DataFrame:
    """Non-header lines that fail the typed ingest, with location and reason."""
    return (
        parse_bank_lines(lines.select("line_id", "source_file", "line_no", "value"))
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line_no", "value", "reason")
        .transform(drop_copies)
    )


def bank_load_audit(lines: DataFrame) -> DataFrame:
    """Per export file: header, valid and invalid lines, and repeated rows."""
    parsed = parse_bank_lines(lines.select("line_id", "source_file", "value"))
    status = (
        F.when(F.col("is_header"), F.lit(0)).when(F.col("is_valid"), F.lit(1)).otherwise(F.lit(2))
    )
    per_line = parsed.groupBy("source_file", "line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(status).alias("status")
    )
    return per_line.groupBy("source_file").agg(
        F.count_if(F.col("status") == 0).alias("header_lines"),
        F.count_if(F.col("status") == 1).alias("valid_lines"),
        F.count_if(F.col("status") == 2).alias("invalid_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
