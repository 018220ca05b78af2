"""Label coding, a partition-independent split and least-squares regression.

* Categorical columns are coded 0..n-1 in sorted value order (Unicode code
  point order, as Spark compares strings), fitted on all rows before any
  split; NULL gets no code.  The codes are a small table applied by joins.
* The hold-out split hashes each row with a seed, so the same seed gives the
  same split however the data is partitioned (unlike ``randomSplit``).
* The fit is MLlib's ordinary least squares with intercept (normal-equation
  solver: executors sum a small Gram matrix, the driver solves it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.keys import number_within

SPLIT_BUCKETS = 1_000_000


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(``column_name``, ``value``, ``code``) for the distinct non-NULL values of ``columns``.

    One pass fans every row out to (column, value) pairs and de-duplicates
    them map-side; numbering then runs per column over its distinct values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    distinct = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    return number_within(distinct, "column_name", ["value"], "_key").select(
        "column_name", "value", (F.col("_key") - 1).cast("int").alias("code"))


def encode(df: DataFrame, codes: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` holding each value's code (NULL for NULL values).

    ``codes`` should be a stored table, so Catalyst sees its size and plans
    the lookups as broadcast joins while it is small.
    """
    out = df
    for c in columns:
        lookup = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(lookup, out[c].cast("string") == lookup[f"_v_{c}"], "left").drop(f"_v_{c}")
    return out


def is_test_row(columns: Sequence[str], seed: int = 42, test_fraction: float = 0.2):
    """Boolean column: the row falls in the hold-out share, decided by a seeded row hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(test_fraction * SPLIT_BUCKETS))


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str,
                      prediction: str = "prediction") -> tuple[LinearRegressionModel, VectorAssembler]:
    """Ordinary least squares with intercept on ``features``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol=label, predictionCol=prediction,
                             solver="normal", regParam=0.0, fitIntercept=True).fit(
        assembler.transform(train))
    return model, assembler


def predict(model: LinearRegressionModel, assembler: VectorAssembler, df: DataFrame) -> DataFrame:
    return model.transform(assembler.transform(df)).drop("_features")


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Mean squared error and R-squared of ``prediction`` against ``label`` in one pass."""
    err = F.col(label) - F.col(prediction)
    sums = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                      F.sum(label).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return sums.select((F.col("sse") / F.col("n")).alias("mse"),
                       (F.lit(1.0) - F.col("sse") / sst).alias("r2"))
