"""Laws of net changes and of joined tables, on rows made up for these tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tablesync.operators import changes as ch
from tablesync.operators import merge
from tablesync.operators.net_changes import net_changes

NAN = float("nan")


def test_net_changes_leave_out_what_cancelled_out(spark):
    start = spark.createDataFrame([(1, "a", 1.0), (2, "b", NAN), (3, None, None), (9, "z", 0.0)], "id long, name string, v double")
    log = [
        (1, "x", 1.0, "u", 1, 1), (1, "a", 1.0, "u", 2, 1),  # changed back within the day
        (2, "b", NAN, "u", 3, 1), (3, None, None, "u", 4, 1),  # nothing differs
        (4, "n", 1.0, "c", 5, 1), (4, None, None, "d", 6, 1),  # came and went
        (5, "n", 1.0, "c", 7, 1), (5, "n", 1.0, "c", 7, 1), (5, "N", 1.0, "u", 8, 2),
        (1, None, None, "d", 9, 2), (1, "a", 1.0, "c", 12, 3), (8, None, None, "d", 10, 2),
        (2, "late", 1.0, "u", 0, 3), (None, "q", 1.0, "c", 11, 3), (3, "q", 1.0, "U", 13, 3),
    ]
    changes = spark.createDataFrame(log, "id long, name string, v double, _op string, _seq long, day int")
    found = net_changes(start, changes, "id", "day")
    assert {tuple(r) for r in found.collect()} == {
        (1, 5, "inserted", "n", 1.0), (2, 5, "updated", "N", 1.0), (2, 1, "deleted", None, None), (3, 1, "inserted", "a", 1.0)
    }
    op = F.when(F.col("change") == "deleted", "d").otherwise("u").alias(ch.OP)
    again = ch.apply_changes(start, found.select("id", "name", "v", op, F.col("day").cast("long").alias(ch.SEQ)), "id")
    assert_same_rows(again.collect(), ch.apply_changes(start, changes, "id").collect())
    assert net_changes(start, changes.limit(0), "id", "day").isEmpty()


ORDERS = [(1, 10, "r", 1), (2, 20, "r", 1), (3, None, "r", 1), (2, 10, "u", 2), (4, 30, "c", 2), (4, 30, "d", 3), (5, 99, "c", 3)]
BUYERS = [(10, "ann", "r", 1), (20, "bob", "r", 1), (10, "anna", "u", 2), (20, "bob", "d", 2), (30, "cy", "c", 3), (None, "no one", "c", 3)]
