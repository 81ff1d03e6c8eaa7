"""Each query with a checking SQL statement equals it, on the small and the odd tables."""

import importlib

import pytest

from tests.oracle import compare

MODULES = ("warehouse_queries", "report_queries", "quality_queries", "series_queries", "forecast_store_queries",
           "customer_queries", "invoice_queries")


def pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"tillroll.plans.{name}")
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and const.isupper() and hasattr(mod, const[:-4].lower()):
                out.append((name, const[:-4].lower()))
    return out


@pytest.mark.parametrize("module,query", pairs())
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_query_equals_sql(spark, request, tables, module, query):
    folder = request.getfixturevalue(tables)
    mod = importlib.import_module(f"tillroll.plans.{module}")
    ok, msg = compare(getattr(mod, query)(spark, folder), getattr(mod, f"{query.upper()}_SQL"), folder)
    assert ok, msg
