"""The sales fact loaded month by month, with an audit of the invoice ids of each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import parse_sheet_date
from martlake.plans.supermarket import (DIMENSIONS, SHEET, INVOICE_KEY_AUDIT_SQL, load_dimensions,
                                        sales_fact_rows)
from martlake.session import new_run_dir
from martlake.sources.key_counts import KeyCounts
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source

FACT = "monthly_sales_fact"
FINDINGS = "invoice_repeats"


def fact_key_counts(lake: Lakehouse) -> KeyCounts:
    """Stored counts of the fact's invoice ids and dimension keys."""
    return KeyCounts(lake, FACT, ["invoice_id", *[d.key for d in DIMENSIONS]])


def load_month(lake: Lakehouse, sheet: DataFrame, month: str) -> None:
    """Append the fact rows of ``month`` (its first day) and store what their audit finds.

    A month loaded again replaces its rows and findings.  The dimensions must hold
    the members of the month's rows.
    """
    rows = sheet.filter(F.trunc(parse_sheet_date("date"), "month") == F.lit(month).cast("date"))
    dims = {d.table: lake.table(d.table) for d in DIMENSIONS}
    folder = lake.path(FACT, "data", f"load_month={month}")
    sales_fact_rows(rows, dims).write.mode("overwrite").parquet(folder)
    counts = fact_key_counts(lake)
    counts.add(month, lake.spark.read.parquet(folder))
    (counts.repeats("invoice_id", month).withColumnRenamed("key_value", "invoice_id")
     .write.mode("overwrite").parquet(lake.path(FINDINGS, "data", f"load_month={month}")))


def load_months(lake: Lakehouse, sheet: DataFrame) -> DataFrame:
    """Load every month of the sheet, earliest first; returns the findings of all loads."""
    load_dimensions(lake, sheet)
    months = sheet.select(F.trunc(parse_sheet_date("date"), "month").cast("string").alias("month")).distinct()
    for row in months.dropna().orderBy("month").collect():
        load_month(lake, sheet, row["month"])
    nothing = lake.spark.createDataFrame([], "load_month date, invoice_id string, new_rows bigint, rows_so_far bigint")
    if months.dropna().isEmpty():
        return nothing
    return lake.register_path(FINDINGS, lake.path(FINDINGS, "data"), schema=nothing.schema,
                              comment="Invoice ids that are missing or already taken, by the load that brought them",
                              properties={"quality": "audit"})


def invoice_repeats_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which monthly load brought invoice ids that are missing or already taken."""
    return load_months(Lakehouse(spark, new_run_dir(spark, "invoice_repeats_by_load")), read_source(spark, source_dir, SHEET))


# The loaded rows are those of the whole fact's audit, told apart by month.
INVOICE_REPEATS_SQL = INVOICE_KEY_AUDIT_SQL.split("SELECT invoice_id, CAST(count(*)")[0] + """,
monthly AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS load_month, invoice_id, count(*) AS new_rows
            FROM loaded GROUP BY ALL),
running AS (SELECT *, CAST(sum(new_rows) OVER (PARTITION BY invoice_id ORDER BY load_month) AS BIGINT) AS rows_so_far
            FROM monthly)
SELECT load_month, invoice_id, new_rows, rows_so_far FROM running WHERE invoice_id IS NULL OR rows_so_far > 1
"""
