"""Feature preparation, splits and per-row gradient jobs.

Prepared rows are ``line_id, label, features``: valid lines with at least
four fields, label = year (not truncated) minus the smallest valid year of
the whole table, features = fields 2 to 4.  Jobs that need the label write
the parsed rows first and take the minimum from there; the others never
compute it.  Either way the raw text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.vectors import dot_const, dot_fixed, poly_expand
from yearcast.operators.gradient import gradient_sum_aggs, gradient_terms as gradient_terms_col
from yearcast.operators.split import keyed_split, random_split_flags
from yearcast.plans.common import labelled, song_lines, write_narrow
from yearcast.session import new_work_dir
from yearcast.sources.songs import prepared_features, prepared_ids

FIXED_WEIGHTS = [1.0, 2.0, 3.0]
DOT_WEIGHTS = [0.5, -1.0, 2.0]


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """All prepared rows with their side of the keyed split (``is_train, fold``)."""
    narrow = write_narrow(spark, song_lines(spark, root), new_work_dir(spark, "prepared"))
    smallest = narrow.agg(F.min("year")).first()[0]
    return labelled(narrow, smallest or 0)


def song_label_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training rows from raw lines; writes them with the min year beside them.

    The raw text is parsed once: the de-duplicated narrow rows are written
    first, the minimum year is read from them, and the labelled rows are
    written from the narrow table.
    """
    out = out or new_work_dir(spark, "song_label_features")
    narrow = write_narrow(spark, song_lines(spark, root), f"{out}/stage")
    m = narrow.agg(F.min("year")).first()[0]
    spark.createDataFrame([(m,)], "min_year int").write.parquet(f"{out}/min_year")
    if m is None:
        rows = spark.createDataFrame([], "line_id bigint, label double, features array<double>")
    else:
        rows = labelled(narrow, m).select("line_id", "label", "features")
    rows.write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def song_poly_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two expansion x, x², y, xy, y², z, xz, yz, z² of every prepared row."""
    return prepared_features(song_lines(spark, root)).select("line_id", poly_expand("features", 3, 2).alias("poly"))


def song_feature_dot(spark: SparkSession, root: str, w=DOT_WEIGHTS) -> DataFrame:
    """Inner product of each prepared row's features with a constant vector."""
    return prepared_features(song_lines(spark, root)).select("line_id", dot_const("features", list(w)).alias("dot"))


def song_keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 split keyed on line id, ten folds on the training side."""
    return keyed_split(prepared_ids(song_lines(spark, root)))


def song_random_split(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Seeded random 80/20 split; each prepared row exactly once."""
    return random_split_flags(prepared_ids(song_lines(spark, root)), 0.8, seed)


def cv_fold_sizes(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Training rows per fold 0..9, 0 for an empty fold."""
    counts = (
        keyed_split(prepared_ids(song_lines(spark, root)), folds=folds)
        .where(F.col("is_train"))
        .groupBy("fold")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return spine.join(F.broadcast(counts), "fold", "left").select(
        "fold", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepared(spark, root).where(F.col("is_train"))


def linear_predict_fixed(spark: SparkSession, root: str, w=FIXED_WEIGHTS) -> DataFrame:
    """Every prepared row scored with given weights and no intercept."""
    return prepared(spark, root).select(
        "line_id", "label", dot_fixed("features", list(w)).alias("prediction")
    )


def gradient_terms(spark: SparkSession, root: str, w=FIXED_WEIGHTS) -> DataFrame:
    """Each training row's least-squares gradient term ``(w.x - y) x``."""
    rows = training_rows(spark, root)
    return rows.select("line_id", gradient_terms_col(rows, list(w)).alias("term"))


def gradient_sum(spark: SparkSession, root: str, w=FIXED_WEIGHTS) -> DataFrame:
    """The summed gradient over all training rows, one row per component."""
    sums = training_rows(spark, root).agg(*gradient_sum_aggs(list(w)))
    comps = F.array(*[F.struct(F.lit(j).alias("idx"), F.col(f"g_{j}").alias("gradient")) for j in range(len(w))])
    return sums.select(F.inline(comps)).select(
        F.col("idx").cast("int"), F.coalesce("gradient", F.lit(0.0)).alias("gradient")
    )
