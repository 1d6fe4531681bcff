"""Scoring of newly sent song lines with saved models.

The model is fitted on the training split of the song table and saved as a
pipeline from raw line to prediction; the scoring job loads that pipeline and
applies it to the typed, de-duplicated requests.  Invalid requests go to a
quarantine; predictions are written to a table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.plans.ingest import ingest_requests
from yearcast.plans.regression import _stats, gd_fit, linear_fit, scoring_pipeline
from yearcast.session import new_work_dir, read_table


def fit_and_save(spark: SparkSession, root: str, out: str, kind: str = "elastic_net") -> tuple[str, int]:
    """Fit the model on the song table's training split and save the pipeline."""
    st = _stats(spark, root)
    model = linear_fit(st) if kind == "elastic_net" else gd_fit(st)
    path = f"{out}/pipeline"
    scoring_pipeline(st.min_year, model).save(path)
    return path, st.min_year


def score_requests(spark: SparkSession, requests: DataFrame, pipeline_path: str) -> DataFrame:
    """Apply a saved pipeline to typed requests (which keep their raw line)."""
    pipe = PipelineModel.load(pipeline_path)
    return pipe.transform(requests).select("request_id", "received_at", "prediction")


def _score_job(spark: SparkSession, root: str, out: str | None, kind: str) -> DataFrame:
    out = out or new_work_dir(spark, f"fresh_scoring_{kind}")
    path, _ = fit_and_save(spark, root, out, kind)
    typed, _ = ingest_requests(spark, read_table(spark, root, "fresh_song_lines"), out)
    score_requests(spark, typed, path).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def fresh_song_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New song lines scored with the saved elastic-net pipeline."""
    return _score_job(spark, root, out, "elastic_net")


def gd_fresh_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New song lines scored with the saved gradient-descent model."""
    return _score_job(spark, root, out, "gradient_descent")


def fresh_song_test_rmse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error of the elastic-net model on new songs whose year is known."""
    out = out or new_work_dir(spark, "fresh_song_test_rmse")
    path, min_year = fit_and_save(spark, root, out, "elastic_net")
    typed, _ = ingest_requests(spark, read_table(spark, root, "fresh_song_lines"), out)
    scored = PipelineModel.load(path).transform(typed.where(F.col("year").isNotNull()))
    err = (F.col("year") - F.lit(min_year)).cast("double") - F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
