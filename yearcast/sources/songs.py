"""Ingest of delivered song-file lines.

A song line is ``year,f1,...,fk``: comma-separated, no header.  The jobs here
turn a table of raw lines (``line_id``, ``source_file``, ``line_no``,
``loaded_at``, ``value``) into

* the typed song table: ``line_id, year INT, features ARRAY<FLOAT>`` (the
  first three features), one row per valid ``line_id``;
* a quarantine of invalid lines with the reason they failed;
* a per-file load audit.

Validity: the line is split on ``,`` with trailing empty fields dropped; it
needs at least one field, every field (used or not) must be a finite decimal
with only characters at or below U+0020 around it, and the year -- field 1
read as a 32-bit float, truncated toward zero -- must fit INT.

Rows that share a ``line_id`` are copies of one physical line; each line_id
is kept once.  De-duplication happens after parsing, on the narrow typed
columns, as a hash aggregate with map-side partial aggregation, so a key with
many copies is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.operators.dedupe import drop_copies

N_FEATURES = 3

REASON_EMPTY = "empty"
REASON_BAD_FIELD = "bad_field"
REASON_YEAR_RANGE = "year_range"


def song_year_float(value: Column) -> Column:
    """Field 1 read as a 32-bit float (null when it is not a number)."""
    return T.first_field(value).try_cast("float")


def song_valid(value: Column) -> Column:
    """A line is valid when every field is a number and the year fits INT.

    One anchored regex checks all fields, so the predicate is cheap to push
    into the scan's filter; it is never expanded per field.
    """
    return T.all_number_line(value) & T.float_fits_int(song_year_float(value))


def song_year(value: Column) -> Column:
    """The year: field 1 as a float, truncated toward zero (null when out of INT)."""
    yf = song_year_float(value)
    return F.when(T.float_fits_int(yf), yf.cast("int"))


def song_features(value: Column, dtype: str = "float", k: int = N_FEATURES) -> Column:
    """Fields 2 to ``k + 1`` (fewer when the line is shorter) as ``dtype``."""
    return T.leading_fields(value, k).try_cast(f"array<{dtype}>")


def song_reason(value: Column) -> Column:
    """Why a line is invalid -- ``'empty'``, ``'bad_field'``, ``'year_range'`` --
    or null when it is valid."""
    return (
        F.when(T.is_blank(value), F.lit(REASON_EMPTY))
        .when(~T.all_number_line(value), F.lit(REASON_BAD_FIELD))
        .when(~T.float_fits_int(song_year_float(value)), F.lit(REASON_YEAR_RANGE))
    )


def parse_song_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when valid), ``year`` and ``features`` to raw lines.

    ``year`` and ``features`` are null for invalid lines.  The input keeps all
    its columns.
    """
    value = F.col(value_col)
    p = lines.withColumn("reason", song_reason(value))
    valid = F.col("reason").isNull()
    return p.withColumn("year", F.when(valid, song_year(value))).withColumn(
        "features", F.when(valid, song_features(value))
    )


def valid_song_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the valid lines, all input columns kept (copies not removed)."""
    return lines.where(song_valid(F.col(value_col)))


def typed_songs(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """The typed song table: ``line_id, year, features``, each line_id once.

    ``features`` holds the ``n_features`` fields after the year (fewer when
    the line is shorter) as FLOAT.
    """
    v = F.col("value")
    return (
        valid_song_lines(lines.select("line_id", "value"))
        .select("line_id", song_year(v).alias("year"), song_features(v, "float", n_features).alias("features"))
        .transform(drop_copies)
    )


def song_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid song lines with location, unchanged text and reason."""
    v = F.col("value")
    return (
        lines.select("line_id", "source_file", "line_no", "value")
        .where(~song_valid(v))
        .select("line_id", "source_file", "line_no", "value", song_reason(v).alias("reason"))
        .transform(drop_copies)
    )


def song_load_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid and invalid lines, and repeated rows.

    Two aggregates: first per ``(source_file, line_id)`` -- at most a few rows
    per key, so no skew even when one file holds most of the table -- then per
    file, which is partially aggregated on the map side.
    """
    flagged = lines.select(
        "line_id", "source_file", "loaded_at", song_valid(F.col("value")).cast("int").alias("ok")
    )
    per_line = flagged.groupBy("source_file", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("ok").alias("is_valid"),
    )
    return per_line.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_valid").cast("bigint").alias("valid_lines"),
        F.sum(1 - F.col("is_valid")).cast("bigint").alias("invalid_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def line_fields(lines: DataFrame) -> DataFrame:
    """Every line's text fields: interior empties kept, trailing ones dropped."""
    return (
        lines.select("line_id", "value")
        .transform(drop_copies)
        .select("line_id", T.split_fields("value").alias("fields"))
    )


def line_tokens(lines: DataFrame) -> DataFrame:
    """Every line lower-cased, split on commas, empty tokens removed."""
    return (
        lines.select("line_id", "value")
        .transform(drop_copies)
        .select("line_id", T.tokenize("value").alias("tokens"))
    )


def token_vectors(lines: DataFrame) -> DataFrame:
    """Lines whose tokens are all numbers, as a vector of all their values.

    Empty fields were removed by the tokenizer, so values after an empty field
    shift left -- the behaviour of a regex tokenizer followed by a vectorizer.
    """
    once = lines.select("line_id", "value").transform(drop_copies)
    return once.where(T.all_number_tokens("value")).select(
        "line_id", T.tokenize("value").try_cast("array<double>").alias("vector")
    )


def songs_view_rows(lines: DataFrame) -> DataFrame:
    """Quote-tolerant four-number ingest: ``line_id, year, f1, f2, f3`` (DOUBLE).

    Fields 1 to 4 have every double quote removed, then must be numbers;
    fields after the fourth are ignored.  The year is not truncated.
    """
    raw = F.split(F.col("value"), ",", -1)
    names = ["year", "f1", "f2", "f3"]
    parts = [T.strip_quotes(F.get(raw, i)) for i in range(4)]
    ok = F.size(raw) >= 4
    for p in parts:
        ok = ok & T.is_number(p)
    cols = [F.col("line_id")] + [p.try_cast("double").alias(n) for p, n in zip(parts, names)]
    return (
        lines.select("line_id", "value")
        .transform(drop_copies)
        .where(ok)
        .select(*cols)
    )


def song_years(lines: DataFrame) -> DataFrame:
    """``line_id, year`` of every valid line, each line_id once."""
    return (
        valid_song_lines(lines.select("line_id", "value"))
        .select("line_id", song_year(F.col("value")).alias("year"))
        .transform(drop_copies)
    )


def _full_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with a year and at least ``N_FEATURES`` fields after it."""
    full = F.size(T.leading_fields(F.col("value"), N_FEATURES)) == N_FEATURES
    return valid_song_lines(lines.select("line_id", "value")).where(full)


def prepared_ids(lines: DataFrame) -> DataFrame:
    """``line_id`` of every line that can serve for training, once."""
    return _full_lines(lines).select("line_id").transform(drop_copies)


def prepared_features(lines: DataFrame) -> DataFrame:
    """``line_id, features`` (fields 2 to 4 as DOUBLE) of the lines of :func:`prepared_ids`."""
    features = song_features(F.col("value"), "double")
    return _full_lines(lines).select("line_id", features.alias("features")).transform(drop_copies)


def scoring_year_float(value: Column) -> Column:
    """Field 1 of a scoring line as a float; null when blank."""
    return T.first_field(value).try_cast("float")


def scoring_valid(value: Column, k: int = N_FEATURES) -> Column:
    """A scoring line is valid when it has at least ``k + 1`` fields, fields 2
    on are all numbers, and field 1 is blank or a number whose truncation
    fits INT."""
    yf = scoring_year_float(value)
    return T.scoring_line(value, k) & (yf.isNull() | T.float_fits_int(yf))


def scoring_reason(value: Column) -> Column:
    """Why a scoring line is invalid, or null when it is valid."""
    yf = scoring_year_float(value)
    return (
        F.when(T.is_blank(value), F.lit(REASON_EMPTY))
        .when(~T.scoring_line(value), F.lit(REASON_BAD_FIELD))
        .when(yf.isNotNull() & ~T.float_fits_int(yf), F.lit(REASON_YEAR_RANGE))
    )


def fresh_typed(requests: DataFrame) -> DataFrame:
    """Typed scoring requests: ``request_id, received_at, source, year, features``.

    Each request_id once; ``year`` is null when field 1 is blank and
    ``features`` are fields 2 to 4 as DOUBLE.
    """
    v = F.col("value")
    yf = scoring_year_float(v)
    return (
        requests.select("request_id", "received_at", "source", "value")
        .where(scoring_valid(v))
        .select(
            "request_id",
            "received_at",
            "source",
            F.when(yf.isNotNull(), yf.cast("int")).alias("year"),
            song_features(v, "double").alias("features"),
        )
        .transform(drop_copies)
    )


def fresh_quarantine(requests: DataFrame) -> DataFrame:
    """Invalid scoring requests with their text and reason, each request_id once."""
    v = F.col("value")
    return (
        requests.select("request_id", "received_at", "source", "value")
        .where(~scoring_valid(v))
        .select("request_id", "received_at", "source", "value", scoring_reason(v).alias("reason"))
        .transform(drop_copies)
    )
