"""Ingest jobs: raw text lines to typed tables, quarantines and load audits.

The writing jobs scan the raw table once: each row is classified, typed
columns are filled for valid rows and location / text / reason for invalid
ones, copies of a line_id are collapsed in one hash aggregate, and a single
write partitions the result into ``side=typed`` and ``side=quarantine``;
reading one side prunes the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.dedupe import drop_copies
from yearcast.plans.common import song_lines
from yearcast.session import new_work_dir, read_table
from yearcast.sources import bank as B
from yearcast.sources import songs as S

# Reference SQL for the bank age histogram over the typed view ``bank``.
BANK_AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS n
FROM bank
WHERE age < 70
GROUP BY age
ORDER BY age
"""


TYPED = "typed"
QUARANTINE = "quarantine"


def with_side(rows: DataFrame) -> DataFrame:
    """Replace the boolean ``ok`` by the partition column ``side``."""
    side = F.when(F.col("ok"), F.lit(TYPED)).otherwise(F.lit(QUARANTINE))
    return rows.withColumn("side", side).drop("ok")


def write_split(rows: DataFrame, path: str):
    """Write classified rows once, partitioned into ``side=typed`` and ``side=quarantine``.

    Returns the schema written, so readers need no inference (an empty input
    writes no partition folder at all).
    """
    sided = with_side(rows)
    sided.write.partitionBy("side").parquet(path)
    return sided.schema


def read_side(spark: SparkSession, path: str, side: str, cols: list[str], schema=None) -> DataFrame:
    """One side of a split write; the filter prunes the other partition."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("side") == F.lit(side)).select(*cols)


# --- songs -----------------------------------------------------------------

TYPED_SONG_COLS = ["line_id", "year", "features"]
QUARANTINE_COLS = ["line_id", "source_file", "line_no", "value", "reason"]


def classify_song_lines(lines: DataFrame, drop: bool = True) -> DataFrame:
    """``ok`` and either typed or quarantine columns for every line.

    With ``drop`` copies are removed (one row per line_id); a stream passes
    ``drop=False`` and de-duplicates with its state store instead.
    """
    v = F.col("value")
    ok = S.song_valid(v)
    classified = (
        lines.select("line_id", "source_file", "line_no", "value")
        .withColumn("ok", ok)
        .select(
            "line_id",
            "ok",
            F.when(F.col("ok"), S.song_year(v)).alias("year"),
            F.when(F.col("ok"), S.song_features(v)).alias("features"),
            F.when(~F.col("ok"), F.col("source_file")).alias("source_file"),
            F.when(~F.col("ok"), F.col("line_no")).alias("line_no"),
            F.when(~F.col("ok"), v).alias("value"),
            F.when(~F.col("ok"), S.song_reason(v)).alias("reason"),
        )
    )
    return classified.transform(drop_copies) if drop else classified


def ingest_song_lines(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed song table and its quarantine under ``out``."""
    schema = write_split(classify_song_lines(lines), f"{out}/songs")
    typed = read_side(spark, f"{out}/songs", TYPED, TYPED_SONG_COLS, schema)
    bad = read_side(spark, f"{out}/songs", QUARANTINE, QUARANTINE_COLS, schema)
    return typed, bad


def song_lines_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed songs (year, first three features), each line_id once.

    Writes the typed table and the quarantine of invalid lines to ``out``
    (a fresh work folder by default) and returns the written typed table.
    """
    out = out or new_work_dir(spark, "song_lines_typed")
    typed, _ = ingest_song_lines(spark, song_lines(spark, root), out)
    return typed


def song_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid song line with location, unchanged text and reason."""
    return S.song_quarantine(song_lines(spark, root))


def song_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, valid / invalid lines, rows read twice."""
    return S.song_load_audit(song_lines(spark, root))


def song_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every line's fields, interior empty fields kept, trailing ones dropped."""
    return S.line_fields(song_lines(spark, root))


def song_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every line lower-cased and split on commas, empty tokens dropped."""
    return S.line_tokens(song_lines(spark, root))


def notebook_token_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All-numeric lines as vectors of all their token values."""
    return S.token_vectors(song_lines(spark, root))


def notebook_songs_view(spark: SparkSession, root: str, view: str = "songs") -> DataFrame:
    """Quote-tolerant four-number songs table, registered as the view ``songs``."""
    rows = S.songs_view_rows(song_lines(spark, root))
    rows.createOrReplaceTempView(view)
    return spark.table(view)


def notebook_sql_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten rows of the songs view, by SQL."""
    notebook_songs_view(spark, root)
    return spark.sql(f"SELECT * FROM songs LIMIT {int(n)}")


# --- scoring requests -----------------------------------------------------

TYPED_REQUEST_COLS = ["request_id", "received_at", "source", "year", "features"]


def classify_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with ``ok`` and typed or quarantine columns."""
    v = F.col("value")
    yf = S.scoring_year_float(v)
    return (
        requests.select("request_id", "received_at", "source", "value")
        .withColumn("ok", S.scoring_valid(v))
        .select(
            "request_id",
            "ok",
            "received_at",
            "source",
            F.when(F.col("ok") & yf.isNotNull(), yf.cast("int")).alias("year"),
            F.when(F.col("ok"), S.song_features(v, "double")).alias("features"),
            v.alias("value"),
            F.when(~F.col("ok"), S.scoring_reason(v)).alias("reason"),
        )
        .transform(drop_copies)
    )


def ingest_requests(spark: SparkSession, requests: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write typed scoring requests and their quarantine under ``out``."""
    schema = write_split(classify_requests(requests), f"{out}/requests")
    typed = read_side(spark, f"{out}/requests", TYPED, TYPED_REQUEST_COLS + ["value"], schema)
    bad_cols = ["request_id", "received_at", "source", "value", "reason"]
    bad = read_side(spark, f"{out}/requests", QUARANTINE, bad_cols, schema)
    return typed, bad


def fresh_lines_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed scoring requests; the year may be unknown (null)."""
    out = out or new_work_dir(spark, "fresh_lines_typed")
    typed, _ = ingest_requests(spark, read_table(spark, root, "fresh_song_lines"), out)
    return typed.select(*TYPED_REQUEST_COLS)


# --- bank -------------------------------------------------------------------

TYPED_BANK_COLS = ["line_id", "age", "job", "marital", "education", "balance"]


def bank_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_lines")


def classify_bank_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines, one row per line_id, with ``ok`` and typed or quarantine columns."""
    p = B.parse_bank_lines(lines.select("line_id", "source_file", "line_no", "value"))
    ok = F.col("is_valid")
    return (
        p.where(~F.col("is_header"))
        .select(
            "line_id",
            ok.alias("ok"),
            "age",
            "job",
            "marital",
            "education",
            "balance",
            F.when(~ok, F.col("source_file")).alias("source_file"),
            F.when(~ok, F.col("line_no")).alias("line_no"),
            F.when(~ok, F.col("value")).alias("value"),
            "reason",
        )
        .transform(drop_copies)
    )


def bank_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed bank rows; writes the typed table and the quarantine to ``out``."""
    out = out or new_work_dir(spark, "bank_typed")
    schema = write_split(classify_bank_lines(bank_lines(spark, root)), f"{out}/bank")
    return read_side(spark, f"{out}/bank", TYPED, TYPED_BANK_COLS, schema)


def bank_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Non-header bank lines failing the typed ingest, with their reason."""
    return B.bank_quarantine(bank_lines(spark, root))


def bank_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: header, valid and invalid lines, and repeated rows."""
    return B.bank_load_audit(bank_lines(spark, root))


def register_bank_view(spark: SparkSession, root: str, view: str = "bank", columns: Sequence[str] = B.TYPED_COLUMNS) -> None:
    B.typed_bank(bank_lines(spark, root), columns).createOrReplaceTempView(view)


def bank_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Customers per age below 70, by SQL over the typed view ``bank``."""
    register_bank_view(spark, root, columns=["age"])
    return spark.sql(BANK_AGE_HISTOGRAM_SQL)


def bank_age_histogram_top20(spark: SparkSession, root: str) -> DataFrame:
    """The twenty youngest ages of the age histogram, as the demo displays them."""
    return bank_age_histogram(spark, root).limit(20)


def bank_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed bank rows per exact job text."""
    typed = B.typed_bank(bank_lines(spark, root), ["job"])
    return typed.groupBy("job").agg(F.count(F.lit(1)).alias("n"))


def bank_balance_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, mean and max balance per job."""
    typed = B.typed_bank(bank_lines(spark, root), ["job", "balance"])
    return typed.groupBy("job").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("balance").alias("min_balance"),
        F.avg("balance").alias("mean_balance"),
        F.max("balance").alias("max_balance"),
    )
