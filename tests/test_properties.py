"""Properties of change application on generated logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesync.operators import changes as ch

_SCHEMA = "k long, v long, _op string, _seq long"

changes_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 6)),
        st.integers(0, 100),
        st.sampled_from(["r", "c", "u", "d", "D", "x"]),
    ),
    max_size=25,
)


def _log(spark, rows):
    return spark.createDataFrame(
        [(k, v, op, seq) for seq, (k, v, op) in enumerate(rows)], _SCHEMA
    )


def _state(df):
    return sorted(tuple(r) for r in df.collect())


def _model(base, rows):
    """Sequential application in log order, the definition of the result."""
    table = dict(base)
    for k, v, op in rows:
        if k is None or op not in ("r", "c", "u", "d"):
            continue
        if op == "d":
            table.pop(k, None)
        else:
            table[k] = v
    return sorted(table.items())


BASE = [(0, 1), (1, 2), (2, 3)]
_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(rows=changes_strategy, cut=st.integers(0, 25))
def test_any_split_of_the_log_gives_the_same_table(spark, rows, cut):
    target = spark.createDataFrame(BASE, "k long, v long")
    log = _log(spark, rows)
    whole = ch.apply_changes(target, log, "k")
    first = ch.apply_changes(target, log.where(f"_seq < {cut}"), "k")
    split = ch.apply_changes(first, log.where(f"_seq >= {cut}"), "k")
    assert _state(whole) == _state(split) == _model(BASE, rows)


@_SETTINGS
@given(rows=changes_strategy)
def test_applying_twice_equals_once(spark, rows):
    target = spark.createDataFrame(BASE, "k long, v long")
    log = _log(spark, rows)
    once = ch.apply_changes(target, log, "k")
    twice = ch.apply_changes(once, log.unionByName(log), "k")
    assert _state(once) == _state(twice)
