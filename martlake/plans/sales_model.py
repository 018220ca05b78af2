"""Regression of the invoice total on coded sales features.

Six categorical columns are coded 0..n-1 in sorted order on all rows, the
clock hour is taken from the ``H:mm`` time text, rows with a missing feature
are left out, a seeded hash puts about a fifth of the rows in a hold-out set,
and ordinary least squares is fitted on the rest and scored on the hold-out.

With every numeric column as a feature the label is a sum of features
(total = cogs + tax), so the fit is exact; the "no leak" variant leaves out
tax, cogs and gross income and shows what the other columns explain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import clock_hour
from martlake.ml.regression import (encode, fit_least_squares, is_test_row, label_codes, predict,
                                    regression_metrics)
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source

SHEET = "supermarket_invoices"
CATEGORICAL = ["branch", "city", "customer_type", "gender", "product_line", "payment"]
NUMERIC = ["unit_price", "quantity", "tax", "hour", "cogs", "gross_margin_percentage",
           "gross_income", "rating"]
FEATURES = [f"{c}_code" for c in CATEGORICAL] + NUMERIC
NO_LEAK_FEATURES = [f for f in FEATURES if f not in ("tax", "cogs", "gross_income")]
LABEL = "total"
SEED = 42


def model_rows(sheet: DataFrame, codes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sheet rows with codes, hour and a hold-out flag; rows missing a feature dropped."""
    split_cols = list(sheet.columns)
    rows = encode(sheet.withColumn("_test", is_test_row(split_cols, SEED)), codes, CATEGORICAL)
    rows = rows.withColumn("hour", clock_hour("time"))
    complete = F.col(LABEL).isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return rows.filter(complete).select("invoice_id", LABEL, *features, "_test")


def fit_and_score(lake: Lakehouse, sheet: DataFrame, features: Sequence[str]):
    """Fit on the training rows; return (scored hold-out rows, all model rows)."""
    codes = lake.replace("sales_label_codes", label_codes(sheet, CATEGORICAL))
    rows = lake.replace("sales_model_rows", model_rows(sheet, codes, features))
    model, assembler = fit_least_squares(rows.filter(~F.col("_test")), features, LABEL)
    return predict(model, assembler, rows.filter(F.col("_test"))), rows


def _lake(spark: SparkSession, job: str) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, job))


def sales_label_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the six categorical sales columns."""
    return label_codes(read_source(spark, source_dir, SHEET), CATEGORICAL)


def _model_report(spark: SparkSession, source_dir: str, job: str, features: Sequence[str]) -> DataFrame:
    lake = _lake(spark, job)
    scored, rows = fit_and_score(lake, read_source(spark, source_dir, SHEET), features)
    sizes = rows.agg(F.count_if(~F.col("_test")).alias("train"), F.count_if(F.col("_test")).alias("test")).first()
    metrics = regression_metrics(scored, LABEL)
    return metrics.select("mse", "r2", F.lit(sizes["train"]).cast("bigint").alias("train_rows"),
                          F.lit(sizes["test"]).cast("bigint").alias("test_rows"))


def sales_total_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out MSE and R-squared of the total regression, with row counts."""
    return _model_report(spark, source_dir, "sales_total_model", FEATURES)


def sales_total_model_no_leak(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same regression without the label's parts (tax, cogs, gross income)."""
    return _model_report(spark, source_dir, "sales_total_model_no_leak", NO_LEAK_FEATURES)


def sales_total_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out rows with their total and the model's prediction."""
    lake = _lake(spark, "sales_total_predictions")
    scored, _ = fit_and_score(lake, read_source(spark, source_dir, SHEET), FEATURES)
    return scored.select("invoice_id", LABEL, "prediction")


# ------------------------------------------- the same results stated in SQL (DuckDB)
# The label codes stated in SQL over the raw sheet registered under its name.
LABEL_CODES_SQL = """
WITH pairs AS (
  SELECT 'branch' AS column_name, branch AS value FROM supermarket_invoices
  UNION SELECT 'city', city FROM supermarket_invoices
  UNION SELECT 'customer_type', customer_type FROM supermarket_invoices
  UNION SELECT 'gender', gender FROM supermarket_invoices
  UNION SELECT 'product_line', product_line FROM supermarket_invoices
  UNION SELECT 'payment', payment FROM supermarket_invoices)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM pairs WHERE value IS NOT NULL
"""
