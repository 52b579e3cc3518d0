"""Tests for filtering on skewed, null and duplicate keys, using both broadcast and shuffle strategies."""

import pytest
from pyspark.sql.functions import col, desc

from tests.compare import assert_same
from ticketveil.functions import skew
from ticketveil.functions.skew import first_per_key, anti_join_keys

SKEWED_ROWS = [
    *((n, "hot", "x") for n in range(300)),
    (1, "once", "y"),
    *[(2, "twice", None)] * 2,
    (3, None, "z"),
]


@pytest.fixture(params=[skew.MAX_KEY_BYTES, 0], ids=["broadcast", "shuffle"])
def table(spark, monkeypatch, request):
    monkeypatch.setattr(skew, "MAX_KEY_BYTES", request.param)
    return spark.createDataFrame(SKEWED_ROWS, "place int, name string, row string")


def test_keeps_first_row_per_key(table):
    expected = [(299, "hot", "x"), (1, "once", "y"), (2, "twice", None)]
    assert_same(first_per_key(table, "name", desc("row.place")), expected)
    assert first_per_key(table.limit(0), "name", desc("row.place")).isEmpty()


def test_anti_join_shuffles_only_when_keys_exceed_broadcast_limit(table, capsys):
    unmatched_df = anti_join_keys(
        table, table.filter(col("row").isin("x", "z")), "name"
    )
    unmatched_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (skew.MAX_KEY_BYTES == 0)
    assert_same(unmatched_df, SKEWED_ROWS[300:])
