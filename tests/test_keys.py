from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake.operators.keys import Reference, duplicate_keys, extend_dimension, number_rows, orphan_keys


def _members(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_number_rows_follows_natural_order_with_nulls_first(spark):
    df = _members(spark, ["c", None, "a", "b", "d", "e"]).repartition(5)
    got = {r.v: r.k for r in number_rows(df, ["v"], "k", start_after=10, partitions=3).collect()}
    assert got == {None: 11, "a": 12, "b": 13, "c": 14, "d": 15, "e": 16}


def test_number_rows_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.format_string("m%05d", (F.col("id") * 7919) % 1000).alias("v")).distinct()
    one = {r.v: r.k for r in number_rows(df.coalesce(1), ["v"], "k", partitions=1).collect()}
    many = {r.v: r.k for r in number_rows(df.repartition(7), ["v"], "k", partitions=5).collect()}
    default = {r.v: r.k for r in number_rows(df.repartition(3), ["v"], "k").collect()}
    assert one == many == default
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_extend_dimension_keeps_existing_keys(spark):
    schema = "k long, v string"
    first = extend_dimension(spark.createDataFrame([], schema), _members(spark, ["B", "C", "C"]), ["v"], "k")
    state = first.select("k", "v")
    assert {r.v: r.k for r in state.collect()} == {"B": 1, "C": 2}
    second = extend_dimension(state, _members(spark, ["A", "B", None]), ["v"], "k")
    assert {r.v: r.k for r in second.collect()} == {None: 3, "A": 4}
    again = extend_dimension(state.unionByName(second.select("k", "v")), _members(spark, ["A", None]), ["v"], "k")
    assert again.count() == 0


def test_duplicate_and_orphan_audits(spark):
    fact = spark.createDataFrame([("x", 1), ("x", 2), (None, 3), ("y", 9), ("z", None)], "id string, ref int")
    dups = {(r.id, r.row_count) for r in duplicate_keys(fact, ["id"]).collect()}
    assert dups == {("x", 2), (None, 1)}
    dim = spark.createDataFrame([(1,), (2,), (3,)], "ref int")
    orphans = orphan_keys(fact, [Reference("ref", "ref", dim, "ref")], value_type="bigint").collect()
    assert [(r.key_name, r.key_value, r.row_count) for r in orphans] == [("ref", 9, 1)]


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="abcXY é", max_size=3)), max_size=30),
       start=st.integers(0, 50), parts=st.integers(1, 4))
def test_number_rows_gives_consecutive_keys_in_value_order(spark, values, start, parts):
    distinct = list(dict.fromkeys(values))
    df = spark.createDataFrame([(v,) for v in distinct], "v string")
    for partitions in (None, parts):
        got = {r.v: r.k for r in number_rows(df, ["v"], "k", start_after=start, partitions=partitions).collect()}
        ordered = sorted(distinct, key=lambda v: (v is not None, (v or "").encode()))
        assert got == {v: start + i + 1 for i, v in enumerate(ordered)}
