"""Groups of loyalty cards: as tight as the best of many plain k-means runs."""

from decimal import Decimal

import numpy as np

from tillroll.operators.segments import card_segments, group_centres
from tillroll.plans import customer_queries


def test_groups_are_tight_and_named_by_revenue(spark, small_tables):
    found = customer_queries.card_segments(spark, small_tables).toPandas()
    assert len(found) == customer_queries.customer_churn(spark, small_tables).count()
    values = np.log1p(np.column_stack([found[c].astype(float).fillna(0).clip(lower=0) for c in ("recency_days", "orders", "revenue")]))
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    groups = {s: points[found.segment == s] for s in ("Economy", "Standard", "Premium")}
    cost = sum(((g - g.mean(axis=0)) ** 2).sum() for g in groups.values())
    assert cost <= 1.02 * group_centres(points, np.ones(len(points)), 3, starts=60)[1]
    means = [g[:, 2].mean() for g in groups.values()]
    assert means == sorted(means)


def test_few_and_close_points(spark):
    schema = "card_id long, recency_days int, orders long, revenue decimal(28,2)"
    rows = [(i, 1, 1, 5) for i in range(50)] + [(50, 300, 9, 900), (51, 301, 9, 900), (52, 301, 9, 900)]
    rows = [(*r[:3], Decimal(r[3])) for r in rows]
    labels = {r.card_id: r.segment for r in card_segments(spark.createDataFrame(rows, schema)).collect()}
    assert len({labels[0], labels[50], labels[51]}) == 3 and labels[51] == labels[52] and labels[0] == labels[49]
    assert len({r.segment for r in card_segments(spark.createDataFrame(rows[:51], schema)).collect()}) == 2
    assert card_segments(spark.createDataFrame([], schema)).count() == 0
