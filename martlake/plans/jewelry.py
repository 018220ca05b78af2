"""Jewelry star schema with natural (text) keys.

Dimensions are distinct descriptions taken from the order lines, with
defaults for missing attributes; the fact has one row per order line.  Each
table is created if absent and reloaded (not appended) on every run, so a
rerun leaves the same rows.  Declared keys are audited, not enforced: order
ids repeat across the lines of an order, and a product whose lines disagree
on an attribute appears on several dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import compact_date_key, utc_date
from martlake.operators.keys import Reference, duplicate_keys, orphan_keys
from martlake.operators.quality import Rule
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source

LINES = "jewelry_orders"

PRODUCT_SCHEMA = "product_id string, product_type string, material string, stone string, color string"
CUSTOMER_SCHEMA = "customer_id string, customer_name string, customer_segment string"
STORE_SCHEMA = "store_id string, store_location string, store_type string"
DATE_SCHEMA = "created_at string, date date, day int, month int, year int, quarter int"
FACT_SCHEMA = ("sale_id string, timestamp timestamp, product_id string, customer_id string, "
               "store_id string, quantity int, price float, total_amount float")

# The customer dimension declares its key NOT NULL: a NULL fails the load.
CUSTOMER_RULES = [Rule("customer_id_not_null", "customer_id IS NOT NULL", "fail")]

# Defaults for missing attributes: 'Unknown', except a missing stone is 'None'.
UNKNOWN = "Unknown"
NO_STONE = "None"


def product_rows(lines: DataFrame) -> DataFrame:
    """Distinct product descriptions, missing attributes defaulted."""
    return lines.select(
        F.coalesce(F.col("product_id").cast("string"), F.lit(UNKNOWN)).alias("product_id"),
        F.coalesce("category_alias", F.lit(UNKNOWN)).alias("product_type"),
        F.coalesce("gold", F.lit(UNKNOWN)).alias("material"),
        F.coalesce("diamond", F.lit(NO_STONE)).alias("stone"),
        F.coalesce("red", F.lit(UNKNOWN)).alias("color"),
    ).distinct()


def customer_rows(lines: DataFrame) -> DataFrame:
    """One row per non-NULL user id."""
    users = lines.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.select(F.col("user_id").cast("string").alias("customer_id"),
                        F.lit(UNKNOWN).alias("customer_name"),
                        F.lit("Regular").alias("customer_segment"))


def store_rows(lines: DataFrame) -> DataFrame:
    """One row per non-NULL brand id (the brand stands for the store)."""
    brands = lines.filter(F.col("brand_id").isNotNull()).select("brand_id").distinct()
    return brands.select(F.col("brand_id").cast("string").alias("store_id"),
                         F.lit(UNKNOWN).alias("store_location"),
                         F.lit("Physical").alias("store_type"))


def date_rows(lines: DataFrame) -> DataFrame:
    """One row per observed UTC order date, keyed by ``yyyyMMdd`` text."""
    dates = (lines.filter(F.col("order_created_at").isNotNull())
             .select(utc_date("order_created_at").alias("date")).distinct())
    d = F.col("date")
    return dates.select(compact_date_key(d).alias("created_at"), d, F.dayofmonth(d).alias("day"),
                        F.month(d).alias("month"), F.year(d).alias("year"),
                        F.quarter(d).alias("quarter"))


def fact_rows(lines: DataFrame) -> DataFrame:
    """One row per order line, keys as text, amount computed in double then float."""
    return lines.select(
        F.col("order_id").cast("string").alias("sale_id"),
        F.col("order_created_at").alias("timestamp"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("user_id").cast("string").alias("customer_id"),
        F.col("brand_id").cast("string").alias("store_id"),
        F.col("sku_quantity").cast("int").alias("quantity"),
        F.col("price_usd").cast("float").alias("price"),
        (F.col("sku_quantity").cast("double") * F.col("price_usd")).cast("float").alias("total_amount"),
    )


TABLES = [
    ("jewelry_product_dimension", PRODUCT_SCHEMA, product_rows, ()),
    ("jewelry_customer_dimension", CUSTOMER_SCHEMA, customer_rows, CUSTOMER_RULES),
    ("jewelry_store_dimension", STORE_SCHEMA, store_rows, ()),
    ("jewelry_date_dimension", DATE_SCHEMA, date_rows, ()),
    ("jewelry_fact", FACT_SCHEMA, fact_rows, ()),
]
_BY_NAME = {t[0]: t for t in TABLES}


def load_table(lake: Lakehouse, table: str, lines: DataFrame) -> DataFrame:
    """Create ``table`` if absent, then reload it from the order lines."""
    _, schema, rows, rules = _BY_NAME[table]
    lake.create_if_absent(table, schema, properties={"quality": "gold"})
    return lake.replace(table, rows(lines), rules=rules)


def load_star(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Load the four dimensions and the fact, audit keys, and report row counts.

    Key audits are written as tables for review; they never reject the load.
    """
    for table, *_ in TABLES:
        load_table(lake, table, lines)
    lake.replace("jewelry_sale_key_audit", sale_key_audit(lake), properties={"quality": "audit"})
    lake.replace("jewelry_product_key_audit", product_key_audit(lake), properties={"quality": "audit"})
    lake.replace("jewelry_fact_orphans", fact_orphans(lake), properties={"quality": "audit"})
    return lake.row_counts([t[0] for t in TABLES])


def sale_key_audit(lake: Lakehouse) -> DataFrame:
    return duplicate_keys(lake.table("jewelry_fact"), ["sale_id"])


def product_key_audit(lake: Lakehouse) -> DataFrame:
    return duplicate_keys(lake.table("jewelry_product_dimension"), ["product_id"])


def fact_orphans(lake: Lakehouse) -> DataFrame:
    refs = [Reference("product_id", "product_id", lake.table("jewelry_product_dimension"), "product_id"),
            Reference("customer_id", "customer_id", lake.table("jewelry_customer_dimension"), "customer_id"),
            Reference("store_id", "store_id", lake.table("jewelry_store_dimension"), "store_id")]
    return orphan_keys(lake.table("jewelry_fact"), refs)


def daily_store_totals(fact: DataFrame) -> DataFrame:
    """Per (UTC date, store): fact rows, quantity and amount."""
    rows = fact.filter(F.col("timestamp").isNotNull() & F.col("store_id").isNotNull())
    return rows.groupBy(utc_date("timestamp").alias("date"), "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("total_amount").cast("double")).alias("amount"))


# ------------------------------------------------------------ job entry points
def _lake(spark: SparkSession, job: str) -> Lakehouse:
    return Lakehouse(spark, new_run_dir(spark, job))


def _table_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return load_table(_lake(spark, table), table, read_source(spark, source_dir, LINES))

    job.__name__ = table
    job.__doc__ = f"Load {table.replace('_', ' ')} from the jewelry order lines."
    return job


jewelry_product_dimension = _table_job("jewelry_product_dimension")
jewelry_customer_dimension = _table_job("jewelry_customer_dimension")
jewelry_store_dimension = _table_job("jewelry_store_dimension")
jewelry_date_dimension = _table_job("jewelry_date_dimension")
jewelry_fact = _table_job("jewelry_fact")


def jewelry_sale_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids of the fact that are NULL or repeat."""
    return duplicate_keys(fact_rows(read_source(spark, source_dir, LINES)), ["sale_id"])


def jewelry_product_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids on more than one product-dimension row."""
    return duplicate_keys(product_rows(read_source(spark, source_dir, LINES)), ["product_id"])


def jewelry_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values that no dimension row carries."""
    lake, lines = _lake(spark, "jewelry_fact_orphans"), read_source(spark, source_dir, LINES)
    for table, *_ in TABLES:
        load_table(lake, table, lines)
    return fact_orphans(lake)


def jewelry_daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jewelry sales per day and store from the fact."""
    return daily_store_totals(fact_rows(read_source(spark, source_dir, LINES)))


def jewelry_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole jewelry star load and report each table's rows."""
    return load_star(_lake(spark, "jewelry_star_load"), read_source(spark, source_dir, LINES))


# ------------------------------------------- the same results stated in SQL (DuckDB)
# Independent statements of what the jobs return, over the raw order lines
# registered under their own name; tests compare the jobs with them.
JEWELRY_PRODUCTS_SQL = """
SELECT DISTINCT coalesce(CAST(product_id AS VARCHAR), 'Unknown') AS product_id,
       coalesce(category_alias, 'Unknown') AS product_type, coalesce(gold, 'Unknown') AS material,
       coalesce(diamond, 'None') AS stone, coalesce(red, 'Unknown') AS color
FROM jewelry_orders
"""

JEWELRY_CUSTOMERS_SQL = """
SELECT DISTINCT CAST(user_id AS VARCHAR) AS customer_id, 'Unknown' AS customer_name,
       'Regular' AS customer_segment
FROM jewelry_orders WHERE user_id IS NOT NULL
"""

JEWELRY_STORES_SQL = """
SELECT DISTINCT CAST(brand_id AS VARCHAR) AS store_id, 'Unknown' AS store_location,
       'Physical' AS store_type
FROM jewelry_orders WHERE brand_id IS NOT NULL
"""

JEWELRY_DATES_SQL = """
WITH d AS (SELECT DISTINCT CAST(make_timestamp(epoch_us(order_created_at)) AS DATE) AS date
           FROM jewelry_orders WHERE order_created_at IS NOT NULL)
SELECT strftime(date, '%Y%m%d') AS created_at, date, CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM d
"""

JEWELRY_SALE_KEY_AUDIT_SQL = """
SELECT CAST(order_id AS VARCHAR) AS sale_id, CAST(count(*) AS BIGINT) AS row_count
FROM jewelry_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""

JEWELRY_PRODUCT_KEY_AUDIT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS row_count
FROM (""" + JEWELRY_PRODUCTS_SQL + """)
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
"""

JEWELRY_DAILY_STORE_TOTALS_SQL = """
SELECT CAST(make_timestamp(epoch_us(order_created_at)) AS DATE) AS date,
       CAST(brand_id AS VARCHAR) AS store_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sku_quantity) AS BIGINT) AS quantity,
       sum(CAST(CAST(CAST(sku_quantity AS DOUBLE) * price_usd AS FLOAT) AS DOUBLE)) AS amount
FROM jewelry_orders WHERE order_created_at IS NOT NULL AND brand_id IS NOT NULL
GROUP BY ALL
"""

JEWELRY_FACT_SQL = """
SELECT CAST(order_id AS VARCHAR) AS sale_id, order_created_at AS timestamp,
       CAST(product_id AS VARCHAR) AS product_id, CAST(user_id AS VARCHAR) AS customer_id,
       CAST(brand_id AS VARCHAR) AS store_id, sku_quantity AS quantity,
       CAST(price_usd AS FLOAT) AS price,
       CAST(CAST(sku_quantity AS DOUBLE) * price_usd AS FLOAT) AS total_amount
FROM jewelry_orders
"""

JEWELRY_STAR_COUNTS_SQL = """
SELECT 'jewelry_product_dimension' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM (""" + JEWELRY_PRODUCTS_SQL + """)
UNION ALL SELECT 'jewelry_customer_dimension', CAST(count(DISTINCT user_id) AS BIGINT) FROM jewelry_orders
UNION ALL SELECT 'jewelry_store_dimension', CAST(count(DISTINCT brand_id) AS BIGINT) FROM jewelry_orders
UNION ALL SELECT 'jewelry_date_dimension',
  CAST(count(DISTINCT CAST(make_timestamp(epoch_us(order_created_at)) AS DATE)) AS BIGINT) FROM jewelry_orders
UNION ALL SELECT 'jewelry_fact', CAST(count(*) AS BIGINT) FROM jewelry_orders
"""

JEWELRY_FACT_ORPHANS_SQL = """
SELECT 'product_id' AS key_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM jewelry_orders WHERE product_id IS NOT NULL
  AND CAST(product_id AS VARCHAR) NOT IN (SELECT product_id FROM (""" + JEWELRY_PRODUCTS_SQL + """))
GROUP BY ALL
"""
