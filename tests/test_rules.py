"""Jobs without a SQL statement, checked against brute force or their promised bounds."""

from __future__ import annotations

import csv
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from conftest import odd_dir
from tablesync.plans import compare, conform, edits, monitor

FOLDERS = ["tiny"] + (["odd"] if odd_dir() else [])


def _folder(tiny: str, where: str) -> str:
    return tiny if where == "tiny" else odd_dir()


def _valid_changes(spark, folder: str) -> pd.DataFrame:
    log = spark.read.parquet(f"{folder}/change_log.parquet").toPandas()
    ok = log["order_id"].notna() & log["_op"].isin(["r", "c", "u", "d"])
    return log[ok].drop_duplicates("_seq")


def _expected_delimited(line: str):
    """Parse one landed line by hand: None to skip, 'reject', or (key, name, amount)."""
    s = line[1:] if line.startswith("﻿") else line
    s = s[:-1] if s.endswith("\r") else s
    s = s.strip(" ")
    if s == "":
        return None
    fields = next(csv.reader([s], quotechar='"', doublequote=True))
    if len(fields) > 3:
        return "reject"
    if not re.fullmatch(r"[+-]?[0-9]+", fields[0]) or not -(2**63) <= int(fields[0]) < 2**63:
        return "reject"
    key = int(fields[0])
    name = f"cust-{key}" if len(fields) < 2 else (fields[1] if fields[1] != "" else None)
    amount = None
    if len(fields) == 3 and fields[2] != "":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[2]):
            return "reject"
        try:
            amount = Decimal(fields[2]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        except InvalidOperation:
            return "reject"
        if abs(amount) >= Decimal(10) ** 13:
            return "reject"
    return key, name, amount


@pytest.mark.parametrize("where", FOLDERS)
def test_delimited_load_matches_hand_parser(spark, tiny, where):
    folder = _folder(tiny, where)
    lines = spark.read.parquet(f"{folder}/landed_lines.parquet").collect()
    want = {}
    for r in lines:
        parsed = _expected_delimited(r["line"])
        if isinstance(parsed, tuple):
            key, name, amount = parsed
            want[r["line_id"]] = (key, name, amount, key % 2 == 1, 0, 1)
    got = {
        r["line_id"]: (r["order_id"], r["cust_name"], r["de_amount"], r["b_vip"], r["priority_code"], r["qty"])
        for r in conform.load_delimited_orders(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("where", FOLDERS)
def test_heavy_hitters_within_bounds(spark, tiny, where):
    folder = _folder(tiny, where)
    changes = _valid_changes(spark, folder)
    n = len(changes)
    true = Counter(changes["order_id"].astype("int64"))
    got = {r["order_id"]: r["est_changes"] for r in monitor.heavy_hitter_keys(spark, folder).collect()}
    assert len(got) <= 20
    for key, count in true.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert true[key] <= est <= true[key] + 0.001 * n


@pytest.mark.parametrize("where", FOLDERS)
def test_lag_quantiles_within_rank_error(spark, tiny, where):
    folder = _folder(tiny, where)
    log = spark.read.parquet(f"{folder}/change_log.parquet").toPandas().drop_duplicates("_seq")
    log["lag"] = (log["ingested_at"] - log["committed_at"]).dt.total_seconds()
    log["day"] = log["committed_at"].dt.date
    got = {r["day"]: r for r in monitor.ingest_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(log["day"])
    for day, lags in log.groupby("day")["lag"]:
        ordered = sorted(lags)
        n = len(ordered)
        row = got[day]
        assert row["changes"] == n

        def lower(q):
            return ordered[max(0, min(n - 1, int(-(-q * n // 1)) - 1))]

        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            assert lower(q - 0.01) - 1e-6 <= row[col] <= lower(q + 0.01) + 1e-6


@pytest.mark.parametrize("where", FOLDERS)
def test_distinct_keys_per_day_within_five_percent(spark, tiny, where):
    folder = _folder(tiny, where)
    changes = _valid_changes(spark, folder)
    changes["day"] = changes["committed_at"].dt.date
    exact = changes.groupby("day")["order_id"].nunique().to_dict()
    got = {r["day"]: r["est_keys"] for r in monitor.distinct_keys_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("where", FOLDERS)
def test_dedupe_target_keeps_latest_sync(spark, tiny, where):
    folder = _folder(tiny, where)
    target = spark.read.parquet(f"{folder}/tgt_orders.parquet")
    rows = edits.rekey_target(spark, folder).collect()
    keys = [r["order_id"] for r in rows]
    assert len(keys) == len(set(keys)) == target.select("order_id").distinct().count()
    latest = target.groupBy("order_id").agg({"synced_at": "max"}).collect()
    latest = {r[0]: r[1] for r in latest}
    all_rows = {repr(tuple(r)) for r in target.collect()}
    for r in rows:
        assert r["synced_at"] == latest[r["order_id"]]
        assert repr(tuple(r)) in all_rows


def test_limit_scan_takes_rows_of_the_table(spark, tiny):
    table = Counter(
        tuple(r) for r in spark.read.parquet(f"{tiny}/tgt_orders.parquet")
        .select("order_id", "cust_name", "synced_at").collect()
    )
    got = Counter(tuple(r) for r in compare.limit_scan(spark, tiny).collect())
    assert sum(got.values()) == min(10, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())


def test_top_k_numbers_the_greatest_keys(spark, tiny):
    rows = compare.top_k_both_sides(spark, tiny).collect()
    for side, table in (("source", "src_orders"), ("target", "tgt_orders")):
        ids = sorted(
            (r[0] for r in spark.read.parquet(f"{tiny}/{table}.parquet").select("order_id").collect()
             if r[0] is not None),
            reverse=True,
        )[:10]
        mine = sorted((r["pos"], r["order_id"]) for r in rows if r["side"] == side)
        assert [p for p, _ in mine] == list(range(1, len(ids) + 1))
        assert [k for _, k in mine] == ids


@pytest.mark.parametrize("where", FOLDERS)
def test_copy_then_verify_loses_nothing(spark, tiny, where):
    folder = _folder(tiny, where)
    counts = {r["status"]: r["keys"] for r in compare.verify_after_copy(spark, folder).collect()}
    accepted, _ = conform.conform_split(spark, folder)
    assert counts["missing"] == 0
    assert counts["changed"] == 0
    assert counts["equal"] == accepted.select("order_id").distinct().count()


def test_schema_check_reports_narrowing(spark, tiny):
    rows = {r["column_name"]: r for r in conform.schema_contract_check(spark, tiny).collect()}
    assert len(rows) == 15
    assert rows["priority_code"]["narrowing"] and rows["qty"]["narrowing"]
    assert rows["f_amount"]["narrowing"] and rows["de_amount"]["narrowing"]
    assert not rows["d_amount"]["narrowing"] and not rows["big_ref"]["narrowing"]
    assert all(r["supported"] for r in rows.values())


@pytest.mark.parametrize("where", FOLDERS)
def test_second_batch_copy_changes_nothing(spark, tiny, where):
    folder = _folder(tiny, where)
    contract = conform.order_contract(spark, folder)
    first = conform.batch_copy_orders(spark, folder)
    second = conform.copy_into_target(spark, folder, first, contract)
    assert Counter(map(repr, first.collect())) == Counter(map(repr, second.collect()))


def test_conformed_rows_take_the_stored_types(spark, tiny):
    stored = spark.read.parquet(f"{tiny}/tgt_orders.parquet").drop("synced_at").schema
    got = conform.conform_orders(spark, tiny).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in stored.fields]


@pytest.mark.parametrize("where", FOLDERS)
def test_vectors_come_back_bit_for_bit(spark, tiny, where):
    import struct

    folder = _folder(tiny, where)
    original = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    decoded = {r["vec_id"]: r["embedding"] for r in conform.embedding_json_roundtrip(spark, folder).collect()}

    def bits(arr):
        return None if arr is None else [None if x is None else struct.pack("<f", x) for x in arr]

    assert decoded.keys() == original.keys()
    assert all(bits(decoded[k]) == bits(original[k]) for k in original)


def _kind(request: str) -> str:
    head = re.sub(r"\s+", " ", request).strip(" ").upper()
    stage = re.search(r"(?<![A-Za-z0-9_.])[A-Za-z0-9_.]*_stage_[0-9]+(?![A-Za-z0-9_.])", request)
    if head.startswith("MERGE"):
        return "merge"
    if head.startswith("INSERT"):
        return "stage_insert" if stage else "insert"
    if head.startswith("DELETE"):
        return "stage_clear" if stage else "delete"
    if head.startswith("CREATE"):
        return "create"
    if re.fullmatch(r"SELECT COUNT\(\*\) FROM [^ ]+", head):
        return "row_count"
    if head.startswith("SELECT"):
        return "read"
    return "other"


@pytest.mark.parametrize("where", FOLDERS)
def test_request_latency_by_kind(spark, tiny, where):
    from tablesync.plans import requests

    folder = _folder(tiny, where)
    log = spark.read.parquet(f"{folder}/request_log.parquet").toPandas()
    log["kind"] = log["request"].map(_kind)
    got = {r["kind"]: r for r in requests.request_latency_by_kind(spark, folder).collect()}
    assert set(got) == set(log["kind"])
    for kind, rows in log.groupby("kind"):
        r = got[kind]
        assert r["requests"] == len(rows)
        assert r["failed"] == int((~rows["success"].astype(bool)).sum())
        timed = sorted(rows["duration_us"].dropna())
        if timed:
            assert r["max_us"] == timed[-1]
            n = len(timed)
            for q, col in ((0.5, "p50_us"), (0.95, "p95_us")):
                lo = timed[max(0, int(-(-(q - 0.01) * n // 1)) - 1)]
                hi = timed[min(n - 1, max(0, int(-(-(q + 0.01) * n // 1)) - 1))]
                assert lo <= r[col] <= hi
