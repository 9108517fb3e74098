"""Dump files without a time in their name, strict JSON, number kinds, and replaced published tables.

All rows here are made up for these tests.
"""

from __future__ import annotations

import os
from tickerscope.plans import publish


def test_a_recomputed_ranking_without_rows_replaces_the_old_one(spark, scratch):
    row = [("s1", "asc", 1, "AAABTC", 1.0, 2.0), ("s2", "asc", 1, "AAABTC", 1.0, 2.0)]
    ranks = spark.createDataFrame(row, "batch_id string, direction string, rank int, symbol string, lastPrice double, quoteVolume double")
    publish.publish_rankings(ranks, scratch)
    publish.publish_rankings(ranks.limit(0), scratch, snapshots=spark.createDataFrame([("s1",)], "batch_id string"))
    assert [r.batch_id for r in publish.read_ranking(spark, scratch, publish.TOP_ASC).collect()] == ["s2"]
