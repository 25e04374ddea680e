"""Connected components against plain Python, on small graphs in small tasks."""

import random

import numpy as np
import pytest

from streamwise.operators.graph import connected_components, smallest_reachable
from streamwise.operators.joins import common_key_join


def reachable(links):
    group = {x: x for link in links for x in link if None not in link and link[0] != link[1]}
    for a, b in links:
        if a in group and b in group:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("task_links", [1_000_000, 50])
def test_chain_hub_and_odd_links(spark, task_links):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    hub = [("hub", f"h{i}") for i in range(200)]
    odd = [("x", "y"), ("y", "x"), ("z", "z"), (None, "n"), ("m", None), ("é", "Z")]
    links = chain + hub + odd
    random.Random(3).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a string, b string").repartition(5), task_links)
    rows = found.collect()
    assert len(rows) == len({r["id"] for r in rows})
    assert {r["id"]: r["component"] for r in rows} == reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_random_graphs():
    pick = random.Random(5)
    for _ in range(50):
        n = pick.randrange(1, 40)
        links = [(pick.randrange(n), pick.randrange(n)) for _ in range(pick.randrange(n + 5))]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        want = reachable(links)
        assert smallest_reachable(a, b, n).tolist() == [want.get(i, i) for i in range(n)]


def test_common_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(900)], "n long, key long")
    lookup = rows.groupBy("key").count().selectExpr("key", "count AS uses", "key * 2 AS double")
    found = {(r["n"], r["key"], r["double"]) for r in common_key_join(rows, lookup, "key", "uses").collect()}
    assert found == {(r["n"], r["key"], 2 * r["key"]) for r in rows.collect()}
