"""Response of bank customers: who subscribed, by every combination of their attributes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.models.response import NUMBERS, BankLineFeaturizer, response_pipeline
from yearcast.operators.dedupe import drop_copies
from yearcast.operators.split import keyed_split
from yearcast.plans.ingest import bank_lines
from yearcast.session import new_work_dir
from yearcast.sources.bank import ATTRIBUTES, BANK_FIELDS, SEPARATOR, parse_bank_lines, plain_text


def bank_responses(lines: DataFrame) -> DataFrame:
    """``line_id``, the plain attributes and ``subscribed`` of valid, complete rows that say yes or no."""
    valid = parse_bank_lines(lines.select("line_id", "value")).where("is_valid").select("line_id", "value")
    fields = T.split_keep("value", SEPARATOR)
    columns = {name: plain_text(F.get(fields, at)) for name, at in ATTRIBUTES.items()}
    answer = plain_text(F.get(fields, BANK_FIELDS - 1))
    rows = valid.where(F.size(fields) == BANK_FIELDS).select(
        "line_id", *[c.alias(name) for name, c in columns.items()], answer.alias("answer")
    )
    return rows.where(F.col("answer").isin("yes", "no")).transform(drop_copies).select(
        "line_id", *ATTRIBUTES, (F.col("answer") == "yes").alias("subscribed")
    )


def bank_response_cube(spark: SparkSession, root: str) -> DataFrame:
    """Customers, subscribers and their share for every combination of attributes, with all subtotals.

    A null attribute stands for all values; an empty text is a value of its
    own.  Rows are first counted by all attributes, so only those counts are
    repeated for the eight groupings.
    """
    counts = bank_responses(bank_lines(spark, root)).groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("subscribed").alias("yes")
    )
    totals = counts.cube(*ATTRIBUTES).agg(F.sum("rows").alias("n"), F.sum("yes").alias("subscribed"))
    return totals.select(*ATTRIBUTES, "n", "subscribed", (F.col("subscribed") / F.col("n")).alias("rate"))


def response_chances(lines: DataFrame, folder: str) -> DataFrame:
    """Fit the response model on the training lines, save it at ``folder``/model and score the test lines.

    Columns: ``line_id``, ``subscribed`` and ``probability``, which is null
    if there are no training lines.  Lines without a yes or no are left out.
    """
    spark = lines.sparkSession
    known = BankLineFeaturizer().transform(lines.select("line_id", "value")).where(F.col("customer_yes").isNotNull())
    keyed_split(known.select("line_id", "value", *[f"customer_{n}" for n in NUMBERS], "customer_yes").transform(drop_copies)).write.parquet(
        f"{folder}/lines"
    )
    rows = spark.read.parquet(f"{folder}/lines")
    train, test = rows.where("is_train"), rows.where(~F.col("is_train"))
    numbers = [F.col(f"customer_{n}") for n in NUMBERS]
    scale = train.agg(*[F.avg(c) for c in numbers], *[F.stddev_pop(c) for c in numbers]).first()
    subscribed = (F.col("customer_yes") == 1).alias("subscribed")
    if scale[0] is None:
        return test.select("line_id", subscribed, F.lit(None).cast("double").alias("probability"))
    pipeline = response_pipeline(list(scale[: len(NUMBERS)]), list(scale[len(NUMBERS) :]))
    pipeline.fit(train.select("line_id", "value")).save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(test.select("line_id", "value"))
    return scored.select("line_id", subscribed, "probability")


def bank_response_model(spark: SparkSession, root: str) -> DataFrame:
    """For each bank customer held back from training, the chance of a subscription, and whether it came."""
    return response_chances(bank_lines(spark, root), new_work_dir(spark, "response"))
