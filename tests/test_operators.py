"""Operators on small rows built here, including odd ones: null keys, repeats, hot keys."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import changes as ch
from tablesync.operators import conform, diff, merge
from tablesync.operators.ordering import gap_sessions, global_row_number
from tablesync.operators.sketches import frequent_items
from tablesync.sinks import jdbc
from tablesync.sinks.staged import merge_statement, refuse_unstorable
from tablesync.sources.ranges import range_predicates, range_scan
from tablesync.streaming.windowed import hourly_change_counts


def test_apply_changes_latest_position_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    log = spark.createDataFrame(
        [
            (2, "b1", "u", 10),
            (2, "b1", "u", 10),  # delivered twice
            (3, None, "d", 11),
            (3, "c2", "c", 12),  # deleted and inserted again
            (4, "d", "c", 13),
            (4, None, "d", 9),  # arrives late, older than the insert
            (None, "x", "c", 14),  # no key
            (5, "e", "C", 15),  # unknown operation
            (6, None, "d", 16),  # delete of an absent key
        ],
        "k long, v string, _op string, _seq long",
    )
    got = {tuple(r) for r in ch.apply_changes(target, log, "k").collect()}
    assert got == {(1, "a"), (2, "b1"), (3, "c2"), (4, "d")}
    bad = {r["reason"] for r in ch.quarantine_changes(log, "k").collect()}
    assert bad == {"null_key", "bad_op"}


def test_latest_by_key_breaks_ties_by_other_columns(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (None, 1, "n")], "k long, t long, v string"
    )
    got = {tuple(r) for r in merge.latest_by_key(df, "k", "t").collect()}
    assert got == {(1, 5, "b"), (None, 1, "n")}


def test_upsert_columns_leaves_other_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, name string, amount long")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k long, name string")
    got = {tuple(r) for r in merge.upsert_columns(target, source, "k", ["name"]).collect()}
    assert got == {(1, "a", 10), (2, "B", 20), (3, "C", None)}


def test_delete_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1, 50), (2, None), (3, 10)], "k long, q long")
    got = {r["k"] for r in merge.delete_where(df, F.col("q") > 40).collect()}
    assert got == {2, 3}


def test_frequent_items_with_a_key_holding_a_third(spark):
    keys = [7] * 3000 + [i % 400 for i in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    true = Counter(keys)
    n = len(keys)
    got = {r["k"]: r["est_count"] for r in frequent_items(df, "k", 50, 5).collect()}
    assert 7 in got
    for key, est in got.items():
        assert true[key] <= est <= true[key] + n / 51


def test_range_predicates_cover_every_row_once(spark):
    rows = [(None,), (-5,), (0,), (1,), (250,), (999,), (1000,), (5000,)]
    df = spark.createDataFrame(rows, "k long")
    got = sorted((r["k"] is None, r["k"]) for r in range_scan(df, "k", 1, 1000, 4).collect())
    assert got == sorted((k is None, k) for (k,) in rows)
    assert len(range_predicates("k", 1, 1000, 4)) == 4


def test_gap_sessions_against_brute_force(spark):
    start = dt.datetime(2026, 5, 1, 0, 0)
    minutes = [0, 10, 40, 70, 101, 131, 200, 230, 260, 500, 530, 560, 590]
    rows = [("hot", i, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [("quiet", 100, start), ("quiet", 101, start + dt.timedelta(minutes=30))]
    df = spark.createDataFrame(rows, "sid string, rid long, ts timestamp_ntz")
    got = {(r["sid"], r["rid"]): r["session_start"] for r in gap_sessions(df, "sid", "ts", "rid", 1800).collect()}
    want = {}
    for sid in ("hot", "quiet"):
        mine = sorted((r for r in rows if r[0] == sid), key=lambda r: (r[2], r[1]))
        current, prev = None, None
        for _, rid, ts in mine:
            if prev is None or ts - prev > dt.timedelta(minutes=30):
                current = ts
            want[(sid, rid)] = current
            prev = ts
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == want


def test_global_row_number_is_consecutive(spark):
    start = dt.datetime(2026, 5, 1)
    rows = [(i, start + dt.timedelta(seconds=7 * i)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").repartition(5)
    got = global_row_number(df, F.date_trunc("minute", "ts"), [F.col("ts"), F.col("id")]).collect()
    assert sorted((r["pos"], r["id"]) for r in got) == [(i + 1, i) for i in range(500)]


def test_diff_by_key_statuses(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (3, None), (4, "x")], "k long, v string")
    got = {r["k"]: (r["status"], r["target_rows"]) for r in diff.diff_by_key(src, tgt, "k", ["v"]).collect()}
    assert got == {1: ("equal", 1), 2: ("changed", 1), 3: ("equal", 2), 4: ("extra", 1)}


def test_merge_statement_quotes_identifiers():
    sql = merge_statement("app.Orders", "app.orders_stage_1", ["p_brand"], ["p_brand", "RESIDUAL"])
    assert 'MERGE INTO "app"."Orders" t USING "app"."orders_stage_1" s' in sql
    assert 't."p_brand" = s."p_brand"' in sql
    assert '"RESIDUAL" = s."RESIDUAL"' in sql
    assert "THEN DELETE" in sql


def test_unstorable_types_are_refused(spark):
    df = spark.createDataFrame([(1, {"a": 1})], "k long, m map<string,int>")
    with pytest.raises(ValueError):
        refuse_unstorable(df.schema)


def _feed(spark, path, rows, mode="errorifexists"):
    """One file of change rows (batch_id, seq, key, name)."""
    df = spark.createDataFrame(rows, "batch_id long, _seq long, id long, name string")
    df.withColumn("_op", F.lit("u")).coalesce(1).write.mode(mode).parquet(path)


def _names(rep):
    return {r["id"]: r["name"] for r in rep.current().collect()}


def test_hourly_counts_take_late_and_repeated_changes_once(spark, tmp_path):
    feed = str(tmp_path / "feed")
    rows = [(1, "2026-05-07 10:00"), (2, "2026-05-02 10:30"), (1, "2026-05-07 10:00"), (3, "2026-05-07 10:10")]
    for seq, at in rows:
        row = spark.createDataFrame([(seq, 1, "u", at)], "_seq long, id long, _op string, at string")
        row.withColumn("committed_at", F.to_timestamp("at")).coalesce(1).write.mode("append").parquet(feed)
    schema = spark.read.parquet(feed).schema
    counts = hourly_change_counts(spark, feed, schema, str(tmp_path / "out"), "id", files_per_batch=1)
    assert sorted(r["changes"] for r in counts.collect()) == [1, 2]


def test_wrapping_to_float_keeps_what_is_not_a_number(spark):
    rows = spark.createDataFrame([(float("nan"),), (1e300,), (-1e300,), (1.5,), (None,)], "d double")
    got = [r[0] for r in rows.select(conform.narrow(F.col("d"), T.FloatType(), "wrap")).collect()]
    assert got[0] != got[0]
    assert got[1:] == [float("inf"), float("-inf"), 1.5, None]


class RecordedDatabase:
    """Stands in for a database: keeps what would be written and run."""

    def __init__(self, fails: bool = False):
        self.fails, self.stages, self.statements = fails, [], []

    def writer(self, df, url, table, batch_size, properties):
        self.stages.append(table)
        return self

    def mode(self, _):
        return self

    def save(self):
        if self.fails:
            raise OSError("connection lost")

    def scalar(self, sql):
        self.statements.append(sql)
        return 1

    def execute(self, statements):
        self.statements += statements


def test_database_stage_has_one_name_and_is_dropped_only_if_written(spark, monkeypatch):
    batch = spark.createDataFrame([(1, "a", "u")], "id long, name string, _op string")
    database = RecordedDatabase()
    monkeypatch.setattr(jdbc, "_writer", database.writer)
    jdbc.upsert(batch, "jdbc:none", "Shop.orders", ["id"], database)
    (stage,) = database.stages
    assert stage.startswith('"Shop"."orders_stage_')
    assert len(database.statements) == 3 and all(stage in s for s in database.statements)

    lost = RecordedDatabase(fails=True)
    monkeypatch.setattr(jdbc, "_writer", lost.writer)
    with pytest.raises(OSError, match="connection lost"):
        jdbc.upsert(batch, "jdbc:none", "Shop.orders", ["id"], lost)
    assert lost.statements == []


def test_arrays_reach_a_database_as_json(spark):
    rows = spark.createDataFrame([(1, ["a", 'b"']), (2, None)], "id long, tags array<string>")
    assert [r["tags"] for r in jdbc.arrays_as_text(rows).orderBy("id").collect()] == ['["a","b\\""]', None]
