"""Orders with the address their customer had when ordering.

The current customer table tells where a customer lives now; invoices, delivery
claims and regional reports need the address valid at the order's time.  Each
order therefore meets the version of its customer whose period holds that time.
A change that reaches the feed late still counts from its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import epoch_text_to_timestamp
from martlake.operators.history import VALID_FROM, VALID_TO, latest_before
from martlake.plans.customers import CUSTOMER_VERSIONS_SQL, change_stream, load_customer_history
from martlake.plans.orders import ORDERS
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source


def with_address_at_purchase(orders: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order that has a number, with ``version_from`` and ``address``.

    Both are NULL without a version valid at the order's time: unknown or NULL
    customer, unreadable time, order before the first change or after a delete.
    """
    placed = orders.filter(F.col("order_number").isNotNull()).select(
        "order_number", "customer_id", epoch_text_to_timestamp("order_datetime").alias("order_datetime"))
    versions = history.select(F.col("id").alias("customer_id"), VALID_FROM, VALID_TO, "address")
    met = latest_before(placed, versions, ["customer_id"], "order_datetime", VALID_FROM, "version")
    # Periods do not overlap, so if the latest one has ended there is none.
    valid = F.col(f"version.{VALID_TO}").isNull() | (F.col(f"version.{VALID_TO}") > F.col("order_datetime"))
    return met.select("order_number", "customer_id", "order_datetime",
                      F.when(valid, F.col(f"version.{VALID_FROM}")).alias("version_from"),
                      F.when(valid, F.col("version.address")).alias("address"))


def order_addresses_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numbered order of the feed with its customer's address at that time."""
    lake = Lakehouse(spark, new_run_dir(spark, "order_addresses_at_purchase"))
    history = load_customer_history(lake, change_stream(spark, source_dir))
    return with_address_at_purchase(read_source(spark, source_dir, ORDERS), history)


ADDRESSES_AT_PURCHASE_SQL = f"""
WITH history AS ({CUSTOMER_VERSIONS_SQL}),
orders AS (SELECT order_number, customer_id,
                  make_timestamp(TRY_CAST(trim(order_datetime) AS BIGINT) * 1000000) AS order_datetime
           FROM order_feed WHERE order_number IS NOT NULL)
SELECT o.order_number, o.customer_id, o.order_datetime, h.valid_from AS version_from, h.address
FROM orders o LEFT JOIN history h
  ON h.id = o.customer_id AND h.valid_from <= o.order_datetime
 AND (h.valid_to IS NULL OR h.valid_to > o.order_datetime)
"""
