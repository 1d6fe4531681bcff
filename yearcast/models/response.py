"""Pipeline that turns a raw bank line into the probability that the customer subscribes.

Its stages are saved with the model, so a saved pipeline scores lines of a
new export as they come.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.functions import text as T
from yearcast.sources.bank import ATTRIBUTES, BANK_FIELDS, SEPARATOR, parse_bank_lines, plain_text

NUMBERS = ("age", "balance")


class BankLineFeaturizer(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw bank line to ``customer_<name>`` columns and ``customer_yes``.

    ``age`` and ``balance`` lose their ``means`` and are divided by their
    ``spreads`` (0 where the spread is 0).  Attributes are written as
    ``name=value``, so an empty text is a value of its own.  All are null
    for a line that is invalid or incomplete; ``customer_yes`` is 1, 0 or,
    where the answer is neither yes nor no, null.  Other columns stay.
    """

    means = Param(Params._dummy(), "means", "training means of age and balance", TypeConverters.toListFloat)
    spreads = Param(Params._dummy(), "spreads", "their standard deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol="value", means=None, spreads=None):
        super().__init__()
        self._setDefault(inputCol="value", means=[0.0, 0.0], spreads=[1.0, 1.0])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        line = F.struct("*")
        parsed = parse_bank_lines(dataset.select(line.alias("row"), F.col(self.getInputCol()).alias("value")))
        fields = T.split_keep("value", SEPARATOR)
        complete = F.col("is_valid") & (F.size(fields) == BANK_FIELDS)
        made = {}
        for name, mean, spread in zip(NUMBERS, self.getOrDefault(self.means), self.getOrDefault(self.spreads)):
            scaled = (F.col(name) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
            made[name] = F.when(complete, scaled)
        for name, at in ATTRIBUTES.items():
            made[name] = F.when(complete, F.concat(F.lit(f"{name}="), plain_text(F.get(fields, at))))
        answer = plain_text(F.get(fields, BANK_FIELDS - 1))
        made["yes"] = F.when(complete & answer.isin("yes", "no"), (answer == "yes").cast("double"))
        return parsed.select("row.*", *[c.alias(f"customer_{name}") for name, c in made.items()])


class SecondProbability(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The second entry of a probability vector as a number, null for a line without features."""

    @keyword_only
    def __init__(self, inputCol="customer_probabilities", outputCol="probability"):
        super().__init__()
        self._setDefault(inputCol="customer_probabilities", outputCol="probability")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        chance = F.when(F.col("customer_job").isNotNull(), vector_to_array(self.getInputCol())[1])
        return dataset.withColumn(self.getOutputCol(), chance)


def response_pipeline(means: list[float], spreads: list[float], penalty: float = 0.0005) -> Pipeline:
    """Unfitted pipeline: logistic regression with ``penalty`` times the sum of squared weights.

    An attribute value that the training lines lack sets no entry.
    """
    texts = [f"customer_{name}" for name in ATTRIBUTES]
    places = [f"{c}_place" for c in texts]
    entries = [f"{c}_entries" for c in texts]
    return Pipeline(
        stages=[
            BankLineFeaturizer(means=means, spreads=spreads),
            StringIndexer(inputCols=texts, outputCols=places, handleInvalid="keep"),
            OneHotEncoder(inputCols=places, outputCols=entries, dropLast=True),
            VectorAssembler(
                inputCols=[*[f"customer_{name}" for name in NUMBERS], *entries], outputCol="customer_features", handleInvalid="keep"
            ),
            LogisticRegression(
                featuresCol="customer_features", labelCol="customer_yes", probabilityCol="customer_probabilities",
                rawPredictionCol="customer_margin", predictionCol="customer_guess",
                regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12,
            ),
            SecondProbability(),
        ]
    )
