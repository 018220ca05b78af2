"""The order pipeline from raw files: ingest, clean, aggregate.

Datasets, in dependency order:

1. ``customers`` (mapping tier, streaming): customer lookup CSV files, every
   column kept as text, schema fixed from the header on the first run;
2. ``sales_orders_raw`` (bronze, streaming): order JSON lines, nested types
   inferred once on the first run and kept, with what does not fit them beside;
3. ``orders_cleaned`` (silver, streaming): new raw orders enriched with the
   customers table cast to its types;
4. ``city_sales_los_angeles`` and ``city_sales_chicago`` (gold): the sums of new
   orders are added on every refresh.

Streaming tables take only files that arrived since the last refresh; each
file is appended once across runs, and a stopped refresh resumes from the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

from martlake.plans.orders import in_item_order, load_city_tables, load_orders_cleaned, typed_customers
from martlake.sources.files import with_rescued_fields
from martlake.sources.lakehouse import Lakehouse
from martlake.streaming.files import (ADDED, add_column, csv_header_schema, file_stream, fixed_schema,
                                      json_inferred_schema, run_available)

# Report label of each dataset and the table holding it, in dependency order.
FLOW_TABLES = {"customers_ingest": "customers", "sales_orders_raw": "sales_orders_raw",
               "orders_cleaned": "orders_cleaned", "city_sales_los_angeles": "city_sales_los_angeles",
               "city_sales_chicago": "city_sales_chicago"}


def ingest_csv_text(lake: Lakehouse, table: str, folder: str, tier: str) -> DataFrame:
    """Append newly arrived CSV files (with header) to ``table``, all columns as text."""
    schema = fixed_schema(lake.spark, lake.path(table, "_schema"),
                          lambda: csv_header_schema(lake.spark, folder))
    stream = file_stream(lake.spark, folder, "csv", schema, header="true", enforceSchema="false",
                         ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    run_available(stream, lake.path(table, "data"), lake.path(table, "_checkpoint"))
    return lake.register_path(table, lake.path(table, "data"), schema=schema,
                              properties={"quality": tier})


def ingest_json_inferred(lake: Lakehouse, table: str, folder: str, tier: str) -> DataFrame:
    """Append newly arrived JSON-lines files to ``table``; types inferred on the first run.

    What later files hold beyond those types stays in ``rescued_fields``, and
    lines that are no JSON object in ``broken_line``.  :func:`field_to_column`
    turns a rescued field into a column.
    """
    schema = fixed_schema(lake.spark, lake.path(table, "_schema"),
                          lambda: json_inferred_schema(lake.spark, folder))
    lines = file_stream(lake.spark, folder, "text", StructType([StructField("value", StringType())]))
    rows = with_rescued_fields(lines, schema, broken_col="broken_line")
    run_available(rows, lake.path(table, "data"), lake.path(table, "_checkpoint"))
    return _publish_rescued(lake, table, rows.schema, [f.name for f in schema if ADDED in f.metadata], tier)


def _publish_rescued(lake: Lakehouse, table: str, schema: StructType, added: list[str], tier: str) -> DataFrame:
    data = lake.path(table, "data")
    if added:
        return lake.register_grown_path(table, data, schema, added, "rescued_fields", properties={"quality": tier})
    return lake.register_path(table, data, schema=schema, properties={"quality": tier})


def field_to_column(lake: Lakehouse, table: str, field: str, kind: DataType = StringType()) -> None:
    """Make a field that files of a JSON table have begun to carry a column of it.

    From the next ingest on the table has the column, filled for stored rows too:
    their values come from ``rescued_fields``.  ``kind`` is a simple type; text that
    does not fit it stays where it is.
    """
    add_column(lake.spark, lake.path(table, "_schema"), field, kind)


def ingest_customers(lake: Lakehouse, folder: str) -> DataFrame:
    """The customers streaming table from lookup CSV files."""
    return ingest_csv_text(lake, "customers", folder, "mapping")


def ingest_orders(lake: Lakehouse, folder: str) -> DataFrame:
    """The bronze raw orders streaming table from order JSON files."""
    return ingest_json_inferred(lake, "sales_orders_raw", folder, "bronze")


def raw_order_stream(lake: Lakehouse, raw: DataFrame, **options: str) -> DataFrame:
    """The stored raw orders as a stream, without what was rescued from their lines.

    The files hold the fields of an item by name; they are read in the order of the silver table.
    """
    schema = in_item_order(raw.drop("rescued_fields", "broken_line").schema)
    return file_stream(lake.spark, lake.path("sales_orders_raw", "data"), "parquet", schema, **options)


def refresh_order_flow(lake: Lakehouse, customers_folder: str, orders_folder: str) -> DataFrame:
    """Refresh every dataset in dependency order; one row per dataset with its row count."""
    ingest_customers(lake, customers_folder)
    raw = ingest_orders(lake, orders_folder)
    load_orders_cleaned(lake, raw_order_stream(lake, raw), typed_customers(lake.table("customers")))
    load_city_tables(lake, {"city_sales_los_angeles": "Los Angeles", "city_sales_chicago": "Chicago"})
    return lake.row_counts(FLOW_TABLES)
