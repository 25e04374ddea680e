"""Jobs without reference SQL, checked against plain-Python versions and
properties on generated rows."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from streamwise.operators.joins import interval_join
from streamwise.plans import feeds
from streamwise.sources import topics as T
from streamwise.sources.tables import read_table
from tests.rows import purchase, purchases


def test_upper_casing_matches_python_on_the_whole_topic(spark, odd_dir):
    got = {(r.part, r.record_offset): r.value_upper for r in feeds.yelling_text(spark, odd_dir).collect()}
    log = read_table(spark, odd_dir, "topic_log").where("topic = 'src-topic'").collect()
    want = {(r.part, r.record_offset): (None if r.record_value is None else r.record_value.upper()) for r in log}
    assert got == want


def _py_mask(card):
    if card is None:
        return None
    pieces = card.rstrip("-").split("-")
    return "xxxx" if len(pieces) < 4 else "xxxx-xxxx-xxxx-" + pieces[3]


def _py_kv(line):
    if line is None:
        return None
    pieces = line.split(":")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return (pieces[0], pieces[1]) if len(pieces) >= 2 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab: ", max_size=10)), min_size=1, max_size=40))
def test_kv_split_matches_python(spark, lines):
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(lines)],
                               "part int, record_offset bigint, record_key string, record_value string")
    rows, rejects = T.split_kv_lines(df)
    got = {r.record_offset: (r.key, r.value) for r in rows.collect()}
    want = {i: _py_kv(v) for i, v in enumerate(lines) if _py_kv(v) is not None}
    assert got == want
    assert rejects.count() + len(got) == len(lines)


def test_interval_join_matches_nested_loop(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def rows(n, prefix):
        out = []
        for i in range(n):
            key = rng.choice(["a", "b", "c", None])
            ts = None if rng.random() < 0.05 else t0 + dt.timedelta(seconds=rng.randrange(0, 4 * 3600))
            out.append((f"{prefix}{i}", key, ts))
        return out

    left, right = rows(300, "l"), rows(300, "r")
    within = 600
    want = sorted(
        (a, b) for a, ka, ta in left for b, kb, tb in right
        if ka is not None and ka == kb and ta is not None and tb is not None
        and abs((tb - ta).total_seconds()) <= within
    )
    ldf = spark.createDataFrame(left, "lid string, lk string, lt timestamp")
    rdf = spark.createDataFrame(right, "rid string, rk string, rt timestamp")
    got = sorted((r.lid, r.rid) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", within).collect())
    assert got == want
