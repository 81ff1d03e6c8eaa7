"""Facts written from tables that are laid out by day already.

All rows here are made up for the test.
"""

from tests.test_daily_refresh import feed
from tillroll.plans import daily_refresh, jobs
from tillroll.sources.tables import TableStore


def test_days_of_stored_facts_are_not_shuffled_again(spark, tmp_path, monkeypatch):
    shuffled, overwrite = [], TableStore.overwrite

    def watched(self, df, name, partition_by=(), together=False):
        if partition_by and not together:
            shuffled.append(name)
        return overwrite(self, df, name, partition_by, together)

    monkeypatch.setattr(TableStore, "overwrite", watched)
    lines = feed(spark, {}, {"invoice_id": "I2", "date_text": "3/9/2019"})
    jobs.build_warehouse(spark, lines, str(tmp_path / "full"))
    assert shuffled == ["nds.fact_invoice"]
    shuffled.clear()
    daily_refresh.add_lines(spark, lines, str(tmp_path / "daily"))
    assert shuffled == ["lines.loaded"]
