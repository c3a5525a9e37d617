"""The yes-or-no model that the predictions share: logistic regression over named traits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, concat_ws, lit, log2

RAW_FEATURES_COL = "traits"
LABEL_COL = "label"

# Traits are hashed, so that no vocabulary is collected and a new value needs no retraining.
_NUM_FEATURES = 2**12
_L2_REG_PARAM = 0.002
# A fit ends when its loss stops falling. The library wants a limit on steps too, and gets none
# that could be reached.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


def build_raw_features(facts: Mapping[str, Column]) -> Column:
    """An array of ``name=value`` texts that describes a row. A null is a value like any other."""
    texts = [
        concat_ws("=", lit(name), value.cast("string")) for name, value in facts.items()
    ]
    return array(*texts).alias(RAW_FEATURES_COL)


def bucketize_count(count: str) -> Column:
    """A count as 0, 1, 2-3, 4-7 and so on, so that huge counts share a trait."""
    return ceil(log2(coalesce(col(count), lit(0)) + 1))


def train(examples: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit a model to rows of ``traits`` and a boolean ``label``, and save it to a new folder.

    Equal examples are merged into one weighted row first. With few distinct traits that leaves a
    small table, so the optimizer's many passes don't scan the source rows. One traitless example
    of each outcome acts as a prior, which gives a model even without any data.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias(RAW_FEATURES_COL),
        (col("id") == 1).alias(LABEL_COL),
    )
    weighted = (
        examples.select(RAW_FEATURES_COL, LABEL_COL)
        .unionByName(prior)
        .groupBy(RAW_FEATURES_COL, col(LABEL_COL).cast("double").alias(LABEL_COL))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_L2_REG_PARAM,
        tol=_TOLERANCE,
        maxIter=_UNLIMITED,
        standardization=False,
    )
    model = regression.fit(_hash_features(weighted))
    model.save(path)
    return model


def score(rows: DataFrame, path: str, name: str) -> DataFrame:
    """``rows`` with the chance of a true label, by the model at ``path``, in column ``name``."""
    scored = LogisticRegressionModel.load(path).transform(_hash_features(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias(name))


def _hash_features(rows: DataFrame) -> DataFrame:
    hashing = HashingTF(
        inputCol=RAW_FEATURES_COL,
        outputCol="features",
        numFeatures=_NUM_FEATURES,
        binary=True,
    )
    return hashing.transform(rows)
