import random

import pandas as pd

from martlake.operators.topk import top_rows, top_rows_per_group, with_rank


def test_per_group_top_k_matches_brute_force_with_a_hot_group_and_ties(spark):
    rng = random.Random(7)
    rows = [("hot", f"r{i % 50}", rng.randint(1, 20)) for i in range(3000)]
    rows += [("cold", f"r{i}", rng.randint(1, 3)) for i in range(6)]
    rows += [("hot", "r1", 20)] * 5
    df = spark.createDataFrame(rows, "page string, ref string, n int").repartition(6)
    got = with_rank(top_rows_per_group(df, ["page"], "n", 10, tie_cols=["ref"]),
                    "n", group_cols=["page"])
    got = got.toPandas().sort_values(["page", "n", "ref"], ascending=[True, False, True])
    pdf = pd.DataFrame(rows, columns=["page", "ref", "n"])
    pdf["rank"] = pdf.groupby("page")["n"].rank(method="min", ascending=False).astype(int)
    want = (pdf.sort_values(["page", "n", "ref"], ascending=[True, False, True])
            .groupby("page").head(10))
    assert got[["page", "ref", "n", "rank"]].values.tolist() == want[["page", "ref", "n", "rank"]].values.tolist()


def test_global_top_k_plans_without_full_sort(spark):
    df = spark.range(1000).selectExpr("id % 97 AS v", "id AS k")
    top = top_rows(df, "v", 5, tie_cols=["k"])
    assert [r.v for r in top.collect()] == [96] * 5
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
