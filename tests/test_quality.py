import pytest
from pyspark.sql import Observation

from martlake.operators.quality import Rule, RuleViolation, apply_rules, violation_counts
from martlake.session import new_run_dir
from martlake.sources.lakehouse import Lakehouse

RULES = [Rule("positive", "x > 0", "warn")]


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_warn_keeps_rows_and_counts_null_as_violation(spark):
    df = _values(spark, [1, 0, None])
    obs = Observation("warn")
    out = apply_rules(df, RULES, obs)
    assert out.count() == 3
    assert obs.get["positive"] == 2


def test_drop_removes_rows_but_counts_all_input(spark):
    rules = [Rule("positive", "x > 0", "drop"), Rule("small", "x < 5", "warn")]
    df = _values(spark, [1, 0, None, 7])
    obs = Observation("drop")
    out = apply_rules(df, rules, obs)
    assert sorted(r.x for r in out.collect()) == [1, 7]
    assert obs.get["positive"] == 2 and obs.get["small"] == 2
    counts = {r.rule: (r.action, r.violations) for r in violation_counts(df, rules).collect()}
    assert counts == {"positive": ("drop", 2), "small": ("warn", 2)}


def test_fail_rule_leaves_published_table_unchanged(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_fail_rule"))
    fail = [Rule("positive", "x > 0", "fail")]
    lake.replace("t", _values(spark, [1, 2]), rules=fail)
    with pytest.raises(RuleViolation):
        lake.replace("t", _values(spark, [1, 0, None]), rules=fail)
    assert sorted(r.x for r in lake.table("t").collect()) == [1, 2]
    with pytest.raises(RuleViolation):
        lake.append("t", _values(spark, [None]), rules=fail)
    assert lake.table("t").count() == 2


def test_replace_merges_new_columns_and_keeps_only_new_rows(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_merge_schema"))
    lake.replace("t", spark.createDataFrame([(1, "b")], "a int, b string"))
    out = lake.replace("t", spark.createDataFrame([(2, "c")], "a int, c string"), merge_schema=True)
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(2, None, "c")]


def test_table_can_be_replaced_from_itself_and_keeps_properties(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_self_replace"))
    lake.replace("t", _values(spark, [1, 2, 3]), properties={"quality": "gold"})
    lake.replace("t", lake.table("t").filter("x > 1"))
    assert sorted(r.x for r in lake.table("t").collect()) == [2, 3]
    assert lake.properties("t")["quality"] == "gold"


def test_failed_write_leaves_published_table_readable(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_failed_write"))
    lake.replace("t", spark.createDataFrame([(1.5,)], "x double").selectExpr("CAST(x AS DECIMAL(4,1)) AS x"))
    overflowing = spark.createDataFrame([(2.5,), (123456.0,)], "x double").selectExpr("CAST(x AS DECIMAL(4,1)) AS x")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|cannot be represented"):
        lake.replace("t", overflowing)
    assert [float(r.x) for r in lake.table("t").collect()] == [1.5]


def test_replace_counts_every_rule_and_drops_drop_rule_rows(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "test_rule_counts"))
    rules = [Rule("positive", "x > 0", "drop"), Rule("small", "x < 5", "warn"), Rule("present", "x IS NOT NULL", "warn")]
    out = lake.replace("t", _values(spark, [1, 0, None, 7]), rules=rules)
    assert sorted(r.x for r in out.collect()) == [1, 7]
    assert lake.rule_counts("t") == {"positive": 2, "small": 2, "present": 1}
    empty = lake.replace("e", spark.createDataFrame([], "x int"), rules=rules)
    assert empty.count() == 0 and lake.rule_counts("e") == {"positive": 0, "small": 0, "present": 0}
