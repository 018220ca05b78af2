"""Customer change feed: validation, CDC apply, tombstones and rescued data.

The change stream carries ``INSERT``/``UPDATE``/``DELETE`` records with an
``operation_date`` sequence.  Rules drop changes without an id or operation
and count (but keep) changes without an address.  The current customer table
keeps, per id, the change with the greatest ``operation_date``; a delete
(operation exactly ``DELETE``) removes the id and stays as a tombstone so an
older change arriving later cannot revive it.  The history table keeps every
version of a customer with the period in which it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.cdc import DELETED, SEQ, ChangeSpec, net_changes
from martlake.operators.history import VALID_FROM, VALID_TO
from martlake.operators.quality import Rule, violation_counts
from martlake.session import new_run_dir
from martlake.sources.files import read_json_with_rescue
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source
from martlake.streaming.cdc import apply_change_stream, apply_history_stream, change_state
from martlake.streaming.files import table_stream
from martlake.streaming.metrics import run_checked

CHANGES = "customer_changes"

CHANGE_RULES = [
    Rule("valid_id", "id IS NOT NULL", "drop"),
    Rule("valid_address", "address IS NOT NULL", "warn"),
    Rule("valid_operation", "operation IS NOT NULL", "drop"),
]

CUSTOMER_CHANGES = ChangeSpec(
    keys=["id"], sequence="operation_date", delete_when="operation = 'DELETE'",
    columns=["firstname", "lastname", "email", "address"])

CHANGE_SCHEMA = ("id bigint, firstname string, lastname string, email string, address string, "
                 "operation string, operation_date timestamp")


def change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw change table of ``source_dir`` read as a file stream."""
    return table_stream(spark, source_dir, CHANGES)


def load_clean_changes(lake: Lakehouse, changes: DataFrame, folder: str = "changes_clean") -> DataFrame:
    """Stream validated changes into an unpublished intermediate folder.

    Returns the rows read back; the folder is not registered as a table.
    """
    data = lake.path(folder, "data")
    lake.spark.createDataFrame([], changes.schema).write.mode("overwrite").parquet(f"{data}/batch_id=-1")
    run_checked(lake, folder, changes, CHANGE_RULES,
                lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{data}/batch_id={batch_id}"))
    return lake.spark.read.schema(changes.schema).parquet(data).select(*changes.columns)


def load_customer_current(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Apply the change stream into the customer state; publish current rows and tombstones."""
    apply_change_stream(lake, changes, CUSTOMER_CHANGES, CHANGE_RULES, "customer_state")
    lake.derive("customer_tombstones", "customer_state", ["id", SEQ],
                where=f"{DELETED}", properties={"quality": "silver"})
    return lake.derive("customer_current", "customer_state", ["id", *CUSTOMER_CHANGES.columns],
                       where=f"NOT {DELETED}", comment="One row per customer id that is not deleted, from its latest change",
                       properties={"quality": "silver"})


def refresh_with_net_changes(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Refresh the current customers and publish what that did to them.

    Table ``customer_net_changes`` has one row per customer that the refresh
    added, changed or removed; applied to the rows before it they give the rows
    after it.  A refresh without news leaves it empty.
    """
    state = change_state(lake, "customer_state", changes.schema, CUSTOMER_CHANGES)
    done = state.last_batch()
    load_customer_current(lake, changes)
    return lake.replace("customer_net_changes", net_changes(state.rows(until=done), state.changes(done), CUSTOMER_CHANGES),
                        comment="Customers that the last refresh added, changed or removed",
                        properties={"quality": "silver"})


def load_customer_history(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Apply the change stream into the stored customer periods; publish the versions.

    A change time that deletes the customer ends the version before it and has no row.
    """
    apply_history_stream(lake, changes, CUSTOMER_CHANGES, CHANGE_RULES, "customer_periods")
    return lake.derive("customer_history", "customer_periods",
                       ["id", *CUSTOMER_CHANGES.columns, VALID_FROM, VALID_TO], where=f"NOT {DELETED}",
                       comment="Every version of each customer, with the period in which it was valid",
                       properties={"quality": "silver"})


# ------------------------------------------------------------ job entry points
def _current(spark: SparkSession, source_dir: str, job: str) -> Lakehouse:
    lake = Lakehouse(spark, new_run_dir(spark, job))
    load_customer_current(lake, change_stream(spark, source_dir))
    return lake


def customer_changes_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that pass the id and operation rules, all columns unchanged."""
    lake = Lakehouse(spark, new_run_dir(spark, "customer_changes_clean"))
    return load_clean_changes(lake, change_stream(spark, source_dir))


def customer_change_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of each change rule over all input rows."""
    return violation_counts(read_source(spark, source_dir, CHANGES), CHANGE_RULES)


def customer_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer table after applying every change."""
    return _current(spark, source_dir, "customer_current").table("customer_current")


def customer_tombstones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deleted customer ids with the time of the deleting change."""
    tombs = _current(spark, source_dir, "customer_tombstones").table("customer_tombstones")
    return tombs.select("id", F.col(SEQ).alias("deleted_at"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer with the period in which it was valid."""
    lake = Lakehouse(spark, new_run_dir(spark, "customer_history"))
    return load_customer_history(lake, change_stream(spark, source_dir))


def rescued_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change-feed JSON lines under the fixed change schema, extra fields rescued."""
    return read_json_with_rescue(spark, folder, _schema(spark))


def _schema(spark: SparkSession):
    return spark.createDataFrame([], CHANGE_SCHEMA).schema


# ------------------------------------------- the same results stated in SQL (DuckDB)
# Independent statements of what the jobs return, over the raw change table
# registered under its own name; tests compare the jobs with them.
CHANGE_RULE_COUNTS_SQL = """
SELECT 'valid_id' AS rule, 'drop' AS action,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM customer_changes
UNION ALL
SELECT 'valid_address', 'warn', CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT)
FROM customer_changes
UNION ALL
SELECT 'valid_operation', 'drop', CAST(count(*) FILTER (WHERE operation IS NULL) AS BIGINT)
FROM customer_changes
"""

CLEAN_CHANGES_SQL = """
SELECT * FROM customer_changes WHERE id IS NOT NULL AND operation IS NOT NULL
"""

_LATEST_CHANGES_CTE = """
latest AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY operation_date DESC, (operation = 'DELETE') DESC,
                    firstname DESC NULLS LAST, lastname DESC NULLS LAST,
                    email DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM customer_changes WHERE id IS NOT NULL AND operation IS NOT NULL)
"""

CURRENT_CUSTOMERS_SQL = """
WITH """ + _LATEST_CHANGES_CTE + """
SELECT id, firstname, lastname, email, address FROM latest
WHERE rn = 1 AND operation <> 'DELETE'
"""

DELETED_CUSTOMERS_SQL = """
WITH """ + _LATEST_CHANGES_CTE + """
SELECT id, operation_date AS deleted_at FROM latest WHERE rn = 1 AND operation = 'DELETE'
"""

CUSTOMER_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY id, operation_date
           ORDER BY (operation = 'DELETE') DESC, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
                    email DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM customer_changes WHERE id IS NOT NULL AND operation IS NOT NULL),
periods AS (
  SELECT *, lead(operation_date) OVER (PARTITION BY id ORDER BY operation_date) AS valid_to
  FROM ranked WHERE rn = 1)
SELECT id, firstname, lastname, email, address, operation_date AS valid_from, valid_to
FROM periods WHERE operation <> 'DELETE'
"""
