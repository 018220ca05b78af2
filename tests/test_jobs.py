"""Job-level behaviour: reruns, schema evolution, laws between related jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from martlake.plans import clickstream, customers, jewelry, sales_model
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source
from tests.compare import diff


def _lake(spark, name):
    return Lakehouse(spark, new_run_dir(spark, name))


def test_tombstones_and_current_partition_the_clean_ids(spark, odd_dir):
    lake = _lake(spark, "test_cdc_law")
    customers.load_customer_current(lake, customers.change_stream(spark, odd_dir))
    current = {r.id for r in lake.table("customer_current").collect()}
    deleted = {r.id for r in lake.table("customer_tombstones").collect()}
    clean = {r.id for r in read_source(spark, odd_dir, "customer_changes")
             .filter("id IS NOT NULL AND operation IS NOT NULL").select("id").distinct().collect()}
    assert not current & deleted and current | deleted == clean


def test_clickstream_fail_rule_blocks_publish(spark):
    lake = _lake(spark, "test_click_fail")
    good = spark.createDataFrame([(1, 2, 5, "a", "b", "link")],
                                 "prev_id long, curr_id long, n long, prev_title string, curr_title string, type string")
    clickstream.load_prepared(lake, good)
    bad = spark.createDataFrame([(1, 2, 0, "a", None, "link")], good.schema)
    try:
        clickstream.load_prepared(lake, bad)
        raise AssertionError("refresh with a non-positive count must fail")
    except Exception as err:
        assert "valid_count" in str(err)
    assert [r.click_count for r in lake.table("clickstream_prepared").collect()] == [5]


def test_jewelry_star_load_is_idempotent(spark, odd_dir):
    lake = _lake(spark, "test_jewelry_rerun")
    lines = read_source(spark, odd_dir, "jewelry_orders")
    first = {r.table_name: r.row_count for r in jewelry.load_star(lake, lines).collect()}
    second = {r.table_name: r.row_count for r in jewelry.load_star(lake, lines).collect()}
    assert first == second and first["jewelry_fact"] == lines.count()


def test_total_model_meets_the_leak_bound(spark, small_dir):
    row = sales_model.sales_total_model(spark, small_dir).first()
    assert row.r2 >= 0.999999 and row.mse <= 1e-6
    preds = sales_model.sales_total_predictions(spark, small_dir)
    assert preds.filter(F.abs(F.col("prediction") - F.col("total")) > 0.01).count() == 0
    assert preds.count() == row.test_rows


def test_prepared_clickstream_records_warn_counts(spark, small_dir):
    lake = _lake(spark, "test_click_counts")
    raw = read_source(spark, small_dir, "wiki_clicks")
    clickstream.load_prepared(lake, raw)
    counts = lake.rule_counts("clickstream_prepared")
    assert counts == {"valid_current_page_title": raw.filter("curr_title IS NULL").count(), "valid_count": 0}
    assert lake.table("clickstream_prepared").count() == raw.count()
