import json
from decimal import Decimal

from martlake.session import new_run_dir
from martlake.sources.files import read_csv, with_rescued_fields
from martlake.sources.lakehouse import Lakehouse

SCHEMA = "id bigint, name string"


def test_rescued_fields_keep_keys_outside_the_schema(spark):
    # Made-up change lines for the test.
    lines = [json.dumps({"id": 1, "name": "a", "phone": "555-0100", "tier": 3}),
             json.dumps({"id": 2}),
             json.dumps({"name": None, "note": "x"})]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    out = with_rescued_fields(df, spark.createDataFrame([], SCHEMA).schema).collect()
    assert [(r.id, r.name, r.rescued_fields) for r in out] == [
        (1, "a", {"phone": "555-0100", "tier": "3"}), (2, None, None), (None, None, {"note": "x"})]


def test_csv_reader_with_and_without_inference(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_csv_read"))
    folder = lake.path("sheet")
    spark.createDataFrame([("Invoice ID,Unit price",), ("a-1,10.5",)], "value string").coalesce(1) \
        .write.text(folder)
    assert read_csv(spark, folder).dtypes == [("Invoice ID", "string"), ("Unit price", "double")]
    assert read_csv(spark, folder, infer_types=False).dtypes == [("Invoice ID", "string"), ("Unit price", "string")]


def test_insert_columns_casts_and_fills_missing_with_null(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_insert_columns"))
    lake.create_if_absent("t", "k bigint, v decimal(10,2), note string")
    lake.create_if_absent("t", "other int")
    lake.insert_columns("t", spark.createDataFrame([(1.005, 7)], "V double, K int"))
    assert [tuple(r) for r in lake.table("t").collect()] == [(7, Decimal("1.01"), None)]
    lake.truncate("t")
    assert lake.table("t").count() == 0 and lake.table("t").columns == ["k", "v", "note"]


def test_partitioned_table_appends_by_position(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_partitioned"))
    lake.replace("p", spark.createDataFrame([(1, "2024-01-01", "x")], "a int, d string, b string"),
                 partition_by=["d"])
    assert lake.table("p").columns == ["a", "d", "b"]
    lake.append("p", spark.createDataFrame([(2, "2024-01-02", "y")], "a int, d string, b string"))
    assert sorted(tuple(r) for r in lake.table("p").collect()) == [(1, "2024-01-01", "x"), (2, "2024-01-02", "y")]


def test_misfits_are_found_once_a_line_and_not_for_each_of_its_keys(spark):
    schema = spark.createDataFrame([], "a bigint, items array<struct<n:bigint>>").schema
    # Lines made up for this test: a mistyped value, a key given twice, an unknown key inside an item.
    lines = ['{"a":1,"items":[{"n":1}]}', '{"a":"1 x","items":[]}', '{"a":1,"a":"x"}', '{"a":2,"items":[{"n":1},{"m":2}]}']
    out = with_rescued_fields(spark.createDataFrame([(x,) for x in lines], "value string"), schema)
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "map_filter" in step and "from_json" in step]
    rescued = out.selectExpr("map_values(rescued_fields) AS v").collect()
    assert [r.v for r in rescued] == [None, ["1 x"], ["1", "x"], ['[{"n":1},{"m":2}]']]
