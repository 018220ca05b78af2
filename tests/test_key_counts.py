"""Audits of single loads against audits of the whole table."""

import random

from martlake.operators.keys import Reference, duplicate_keys, orphan_keys
from martlake.plans import monthly_sales
from martlake.session import new_run_dir
from martlake.sources.key_counts import KeyCounts
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source


def test_audits_by_load_add_up_to_a_full_audit(spark):
    rng = random.Random(2)
    lake = Lakehouse(spark, new_run_dir(spark, "test_key_counts"))
    counts = KeyCounts(lake, "fact", ["id", "city"])
    loads = {f"l{i}": [(rng.choice([None, *range(25)]), rng.choice([None, 1, 2, 3, 9])) for _ in range(15)] for i in range(4)}
    schema = "id long, city long"
    latest = {}
    for name, rows in loads.items():
        counts.add(name, spark.createDataFrame(rows, schema))
        counts.add(name, spark.createDataFrame(rows, schema))  # loaded again
        latest |= {r.key_value: r.rows_so_far for r in counts.repeats("id", name).collect()}
    fact = spark.createDataFrame([r for rows in loads.values() for r in rows], schema)
    full = {None if r.id is None else str(r.id): r.row_count for r in duplicate_keys(fact, ["id"]).collect()}
    assert latest == full
    references = [Reference("city_key", "city", spark.createDataFrame([(1,), (2,)], "city long"), "city")]
    assert sorted(counts.orphans(references).collect()) == sorted(orphan_keys(fact, references).collect())
    new = spark.createDataFrame(loads["l2"], schema)
    assert sorted(counts.orphans(references, "l2").collect()) == sorted(orphan_keys(new, references).collect())


def test_a_month_loaded_again_repeats_nothing(spark, odd_dir):
    lake = Lakehouse(spark, new_run_dir(spark, "test_months"))
    sheet = read_source(spark, odd_dir, "supermarket_invoices")
    before = sorted(map(repr, monthly_sales.load_months(lake, sheet).collect()))
    monthly_sales.load_month(lake, sheet, "2024-02-01")
    assert sorted(map(repr, lake.table(monthly_sales.FINDINGS).collect())) == before
