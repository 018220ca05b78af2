import numpy as np
from pyspark.sql import functions as F

from martlake.ml.regression import (fit_least_squares, is_test_row, label_codes, predict,
                                    regression_metrics)


def test_label_codes_sort_by_code_point(spark):
    df = spark.createDataFrame([("b", "q"), ("b", "p"), ("a", None), ("C", "p"), (None, "r"), (" a", "q")],
                               "x string, y string")
    want = {("x", " a"): 0, ("x", "C"): 1, ("x", "a"): 2, ("x", "b"): 3, ("y", "p"): 0, ("y", "q"): 1, ("y", "r"): 2}
    assert {(r.column_name, r.value): r.code for r in label_codes(df, ["x", "y"]).collect()} == want


def test_exact_linear_fit_and_metrics(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=400), rng.normal(size=400)
    y = 3 * a - 2 * b + 7
    df = spark.createDataFrame([(float(x), float(z), float(t)) for x, z, t in zip(a, b, y)], "a double, b double, y double")
    model, assembler = fit_least_squares(df, ["a", "b"], "y")
    assert np.allclose(model.coefficients.toArray(), [3, -2], atol=1e-6)
    assert abs(model.intercept - 7) < 1e-6
    metrics = regression_metrics(predict(model, assembler, df), "y").first()
    assert metrics.mse < 1e-10 and metrics.r2 > 0.999999


def test_fit_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([1.5, -0.5, 2.0]) + 4 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    model, _ = fit_least_squares(df, ["a", "b", "c"], "y")
    design = np.column_stack([x, np.ones(300)])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(list(model.coefficients) + [model.intercept], coef, atol=1e-8)


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") * 3).alias("x"))
    flag = is_test_row(["id", "x"])
    one = {r.id for r in df.coalesce(1).filter(flag).collect()}
    many = {r.id for r in df.repartition(9).filter(flag).collect()}
    assert one == many
    assert 0.17 < len(one) / 5000 < 0.23
