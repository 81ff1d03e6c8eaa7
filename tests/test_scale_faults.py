"""Results that must hold at any size: generated keys, least squares, and text in CSV files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.keys import assign_surrogate_keys
from tillroll.operators.linear import fit_grouped
from tillroll.sources.csv_export import export_csv, read_csv_extract


def test_keys_are_distinct_on_many_tasks(spark):
    n = 1_200_000
    members = spark.range(n).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"), F.col("id").cast("string").alias("extra"))
    keyed = assign_surrogate_keys(members, "k", ["h"], ["g"], num_partitions=8)
    for row in keyed.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("k").alias("d"), F.min("k").alias("a"), F.max("k").alias("b")).collect():
        assert (row.n, row.d, row.a, row.b) == (n // 3, n // 3, 1, n // 3)


@pytest.mark.parametrize("size", [1e3, 1e6, 1e9])
def test_least_squares_keeps_small_features_beside_large_ones(spark, size):
    random = np.random.default_rng(3)
    weekday, month, before = random.integers(0, 7, 80), random.integers(1, 13, 80), random.random(80) * size
    y = 5 * size + 0.1 * size * weekday + 0.5 * size * month + 0.3 * before
    rows = spark.createDataFrame([(1, float(a), float(b), float(c), 4.0, float(d)) for a, b, c, d in zip(weekday, month, before, y, strict=True)],
                                 "s int, weekday double, month double, before double, constant double, y double")
    coef = fit_grouped(rows, ["s"], ["weekday", "month", "before", "constant"], "y").first().coef
    assert np.allclose(coef[1:], [0.1 * size, 0.5 * size, 0.3, 0], rtol=1e-5)


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    texts = ["plain", "  padded  ", 'a "quoted" word', "two\nlines", "comma, and \\ slash", "é"]  # made up for the test
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, name string")
    assert export_csv(rows, str(tmp_path / "out")) == len(texts)
    back = read_csv_extract(spark, str(tmp_path / "out"), "id int, name string")
    assert {r.id: r["name"] for r in back.collect()} == dict(enumerate(texts))
