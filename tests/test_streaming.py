"""Incremental ingestion and stream jobs: exactly-once appends, fixed schemas, restarts."""

import json
import re

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martlake.operators.cdc import ChangeSpec
from martlake.operators.quality import Rule
from martlake.plans.order_flow import field_to_column, ingest_csv_text, ingest_json_inferred
from martlake.session import new_run_dir
from martlake.sources.files import with_rescued_fields
from martlake.sources.lakehouse import Lakehouse
from martlake.streaming.cdc import apply_change_stream, change_state
from martlake.streaming.files import file_stream
from martlake.streaming.metrics import rule_totals


def _write_lines(spark, folder, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1) \
        .write.mode("append").text(folder)


def test_csv_ingest_appends_each_file_once_with_text_schema(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_csv_ingest"))
    folder = lake.path("incoming")
    _write_lines(spark, folder, ["id,name", "1,a", "2, b "])
    ingest_csv_text(lake, "people", folder, "mapping")
    again = ingest_csv_text(lake, "people", folder, "mapping")
    assert again.count() == 2
    _write_lines(spark, folder, ["id,name", "3,", "3,"])
    out = ingest_csv_text(lake, "people", folder, "mapping")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("1", "a"), ("2", " b "), ("3", None), ("3", None)], key=repr)
    assert dict(out.dtypes) == {"id": "string", "name": "string"}
    assert lake.properties("people")["quality"] == "mapping"


def test_json_ingest_keeps_first_inferred_schema_and_loses_nothing(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_json_ingest"))
    folder = lake.path("incoming")
    _write_lines(spark, folder, [json.dumps({"a": 1, "items": [{"q": 2, "p": "x"}]}), json.dumps({"a": None})])
    first = ingest_json_inferred(lake, "raw", folder, "bronze")
    kept = [("rescued_fields", "map<string,string>"), ("broken_line", "string")]
    assert first.dtypes == [("a", "bigint"), ("items", "array<struct<p:string,q:bigint>>"), *kept]
    # Later files, made up for the test: new fields, also inside items, values of other types and a cut line.
    _write_lines(spark, folder, ['{"a":5,"extra":"new","items":[]}', '{"a":2.5,"items":[{"q":1}]}', "",
                                 '{"a":6,"items":[{"q":"two","p":"y"}]}', '{"a":7,"items":[]',
                                 '{"a":8,"items":[{"q":1},null,{"q":3,"gift":true}]}'])
    out = ingest_json_inferred(lake, "raw", folder, "bronze")
    assert out.dtypes == first.dtypes
    rows = [(r.a, r.rescued_fields, r.broken_line) for r in out.collect()]
    assert sorted(rows, key=repr) == sorted([
        (1, None, None), (None, None, None), (5, {"extra": "new"}, None), (None, {"a": "2.5"}, None),
        (6, {"items": '[{"q":"two","p":"y"}]'}, None), (None, None, '{"a":7,"items":[]'),
        (8, {"items": '[{"q":1},null,{"q":3,"gift":true}]'}, None)], key=repr)
    assert [x and x.q for x in out.filter("a = 8").first()["items"]] == [1, None, 3]
    assert [len(r["items"]) for r in out.filter("a = 1 OR rescued_fields['a'] = '2.5'").collect()] == [1, 1]


def test_a_rescued_field_becomes_a_column_of_old_and_new_rows(spark):
    # Made-up lines: the field appears in the second file, once with a value that is no number.
    files = [['{"a":1}', '{"a":2}'], ['{"a":3,"n":5,"x":"y"}', '{"a":4,"n":"five"}'], ['{"a":5,"n":6}', '{"a":6,"n":"six"}', '{"a":7}']]
    for column_after in (1, 2, 3):
        lake = Lakehouse(spark, new_run_dir(spark, f"test_growth_{column_after}"))
        folder = lake.path("incoming")
        for place, lines in enumerate(files, 1):
            _write_lines(spark, folder, lines)
            ingest_json_inferred(lake, "raw", folder, "bronze")
            if place == column_after:
                field_to_column(lake, "raw", "n", LongType())
                field_to_column(lake, "raw", "n", LongType())  # asking twice changes nothing
        table = ingest_json_inferred(lake, "raw", folder, "bronze")
        got = {r.a: (r.n, r.rescued_fields) for r in table.collect()}
        assert got == {1: (None, None), 2: (None, None), 3: (5, {"x": "y"}), 4: (None, {"n": "five"}),
                       5: (6, None), 6: (None, {"n": "six"}), 7: (None, None)}
        assert table.count() == 7 and lake.properties("raw")["quality"] == "bronze"


def test_lines_that_fit_are_parsed_once_and_others_lose_nothing(spark):
    # Made-up lines: colons inside strings, NULLs, repeated and escaped keys, unknown keys inside items.
    expected = {
        '{"a":1,"t":"x","i":[{"q":1,"p":"y"}]}': (1, "x", 1, None), '{"a":2,"t":"12:30"}': (2, "12:30", None, None),
        '{"a":3,"t":null}': (3, None, None, None), '{"a":4,"z":5}': (4, None, None, {"z": "5"}), "{}": (None,) * 4,
        '{"a":5,"i":[{"q":1,"x":2}]}': (5, None, 1, {"i": '[{"q":1,"x":2}]'}), '{"\\u0061":6}': (6, None, None, None),
        '{"a":7,"i":[{"q":1,"q":2}]}': (7, None, 1, None), '{"a":8,"t":{"k":1}}': (8, '{"k":1}', None, None)}
    lines = spark.createDataFrame([(line,) for line in expected], "value string")
    schema = spark.createDataFrame([], "a long, t string, i array<struct<q long, p string>>").schema
    out = with_rescued_fields(lines, schema)
    got = [(r.a, r.t, None if r.i is None else len(r.i), r.rescued_fields) for r in out.collect()]
    assert got == list(expected.values())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType") == len(re.findall(r"CASE WHEN NOT _fits#\d+ THEN from_json\(MapType", plan)) == 1


def test_lines_with_new_top_level_fields_are_not_searched_for_others(spark):
    # Made-up lines: new fields, one with an escaped colon that must not hide an unknown key inside an item.
    expected = {
        '{"a":1,"i":[{"q":1}],"z":"5","y":true}': {"z": "5", "y": "true"}, '{"a":2,"z":{"k":"1:2"}}': {"z": '{"k":"1:2"}'},
        '{"i":[{"x":1}],"z":"\\u003a"}': {"i": '[{"x":1}]', "z": ":"}, '{"a":3,"z":null}': {"z": None},
        '{"a":"b","z":4}': {"a": "b", "z": "4"}}
    schema = spark.createDataFrame([], "a long, i array<struct<q long>>").schema
    out = with_rescued_fields(spark.createDataFrame([(line,) for line in expected], "value string"), schema)
    assert [r.rescued_fields for r in out.collect()] == list(expected.values())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"CASE WHEN \(_fits#\d+ OR coalesce\(\(_unread#\d+ = size\(_others#\d+, false\)\), false\)\) THEN \[\]", plan)


SPEC = ChangeSpec(keys=["id"], sequence="seq", delete_when="op = 'DELETE'", columns=["v"])
RULES = [Rule("valid_id", "id IS NOT NULL", "drop"), Rule("has_v", "v IS NOT NULL", "warn")]


def test_change_stream_applies_new_files_once_across_restarts(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_change_stream"))
    folder = lake.path("changes")
    schema = "id long, seq long, op string, v string"
    spark.createDataFrame([(1, 5, "UPDATE", "a"), (2, 5, "DELETE", None), (None, 1, "UPDATE", "x")],
                          schema).write.mode("append").parquet(folder)
    def stream():
        return file_stream(spark, folder, "parquet", spark.createDataFrame([], schema).schema)

    apply_change_stream(lake, stream(), SPEC, RULES, "state")
    # Older changes arrive late, in a second run; the replayed run adds nothing.
    spark.createDataFrame([(1, 3, "UPDATE", "old"), (2, 3, "UPDATE", "revived?"), (3, 1, "INSERT", None)],
                          schema).write.mode("append").parquet(folder)
    apply_change_stream(lake, stream(), SPEC, RULES, "state")
    state = apply_change_stream(lake, stream(), SPEC, RULES, "state")
    live = {r.id: r.v for r in state.filter(~F.col("_deleted")).collect()}
    assert live == {1: "a", 3: None}
    totals = {r.rule: (r.violations, r.kept) for r in rule_totals(lake.table("state_rule_batches")).collect()}
    assert totals == {"valid_id": (1, 5), "has_v": (2, 4)}


def test_rule_counts_cover_every_micro_batch(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_many_batches"))
    folder = lake.path("changes")
    schema = "id long, seq long, op string, v string"
    for i in range(5):
        spark.createDataFrame([(i, 1, "INSERT", None), (None, 1, "INSERT", "x")], schema) \
            .coalesce(1).write.mode("append").parquet(folder)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder))
        apply_change_stream(lake, stream, SPEC, RULES, "state")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    totals = {r.rule: (r.violations, r.kept) for r in rule_totals(lake.table("state_rule_batches")).collect()}
    assert totals == {"valid_id": (5, 5), "has_v": (5, 5)}
    assert lake.table("state_rule_batches").select("batch_id").distinct().count() == 5


def test_compaction_changes_no_row_and_its_buckets_double_when_outgrown(spark, monkeypatch):
    from martlake.streaming import keyed_table

    monkeypatch.setattr(keyed_table, "KEYS_PER_BUCKET", 2)
    lake = Lakehouse(spark, new_run_dir(spark, "test_rebucket"))
    folder = lake.path("changes")
    schema = spark.createDataFrame([], "id long, seq long, op string, v string").schema

    def refresh(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        before = apply_change_stream(lake, file_stream(spark, folder, "parquet", schema), SPEC, RULES, "state").collect()
        after = change_state(lake, "state", schema, SPEC).compact()
        assert sorted(before) == sorted(after.collect())
        return after

    refresh([(i, 1, "INSERT", "a") for i in range(6)])
    first = int(lake.properties("state_base")["martlake.buckets"])
    refresh([(i, 2, "UPDATE", "b") for i in range(40)])
    state = refresh([(1, 3, "UPDATE", "c")])
    assert int(lake.properties("state_base")["martlake.buckets"]) == 2 * first
    assert lake.properties("state_base")["martlake.keys"] == "40"
    live = {r.id: r.v for r in state.filter(~F.col("_deleted")).collect()}
    assert live == {**{i: "b" for i in range(40)}, 1: "c"}


def test_a_refresh_writes_only_changed_keys(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_changed_keys"))
    folder = lake.path("changes")
    schema = spark.createDataFrame([], "id long, seq long, op string, v string").schema
    for rows in ([(i, 5, "INSERT", "a") for i in range(20)],
                 [(3, 6, "UPDATE", "b"), (4, 4, "UPDATE", "late"), (5, 5, "INSERT", "a"), (30, 1, "INSERT", None)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        apply_change_stream(lake, file_stream(spark, folder, "parquet", schema), SPEC, RULES, "state")
    state = change_state(lake, "state", schema, SPEC)
    written = spark.read.parquet(state.log).filter("batch_id = 1")
    assert sorted(r.id for r in written.collect()) == [3, 30]
    assert sorted(r.id for r in state.changes(after=0).collect()) == [3, 30]
    assert {r.id: r.v for r in state.rows(until=0).collect()} == {i: "a" for i in range(20)}


def _numbers(df):
    return sorted(r.order_number for r in df.collect())
