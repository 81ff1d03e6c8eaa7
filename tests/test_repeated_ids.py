"""Only lines whose invoice id may repeat are sorted and shuffled to find the first one.

All lines here are made up for the test.
"""

from tests.test_daily_refresh import feed
from tillroll.operators import dedupe, facts
from tillroll.sources.feed import valid_lines
from tillroll.streaming import ingest


def watch(monkeypatch, module, name):
    """The rows that the function ``name`` gets in each call."""
    rows, function = [], getattr(module, name)

    def watched(df, *args):
        rows.append(df.count())
        return function(df, *args)

    monkeypatch.setattr(module, name, watched)
    return rows


def test_lines_of_one_invoice_stay_where_they_are(spark, monkeypatch):
    ids = [f"I{i}" for i in range(40)] + ["I7", "I7", "I9"]
    lines = feed(spark, *[{"invoice_id": name, "line_no": 100 - i} for i, name in enumerate(ids)])
    expected = sorted(map(tuple, dedupe.first_per_key(valid_lines(lines), ["invoice_id"], facts.SOURCE_ORDER).collect()))
    compared = watch(monkeypatch, dedupe, "first_per_key")
    assert sorted(map(tuple, facts.loaded_invoices(valid_lines(lines)).collect())) == expected
    assert compared == [5]
    assert len(expected) == 40


def test_stream_compares_only_ids_that_came_before(spark, tmp_path, monkeypatch):
    compared = watch(monkeypatch, ingest, "first_lines")
    write = ingest.append_batch(str(tmp_path / "invoices"))
    write(feed(spark, *[{"invoice_id": f"I{i}", "line_no": i + 1} for i in range(20)]), 0)
    write(feed(spark, *[{"invoice_id": f"I{i}", "line_no": i + 1, "city": "later"} for i in [*range(18, 40), 30]]), 1)
    assert compared == [0, 4]
    stored = {r.invoice_id: r.city for r in spark.read.parquet(str(tmp_path / "invoices")).collect()}
    assert len(stored) == spark.read.parquet(str(tmp_path / "invoices")).count() == 40
    assert [i for i in range(40) if stored[f"I{i}"] == "later"] == list(range(20, 40))
