"""Lineage is cut through the shared folder, which a local session gets by itself."""

from eventide import session
from eventide.plans import common


def test_intermediate_tables_ask_for_the_shared_folder(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(session, "shared_dir", asked.append)
    assert common.parsed_once(spark.range(3)).count() == common.materialized(spark.range(3)).count() == 3
    assert len(asked) == 2
