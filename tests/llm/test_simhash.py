"""SimHash fingerprints and their links against plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from streamwise.llm.simhash import fingerprint, link_fingerprints, longer_masks, near_links, position_groups, simhash_duplicates
from streamwise.operators.graph import connected_components

BASE = " ".join(f"w{i}" for i in range(300))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items):
    """The smallest id that links of at most four bits reach, for (id, fingerprint) pairs."""
    group = {i: i for i, _ in items}
    for (i, a), (j, b) in combinations(items, 2):
        if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_any_four_parts_hold_a_group():
    groups = [set(g) for g in position_groups()]
    assert len(groups) == 20
    assert all(any(g <= set(four) for g in groups) for four in combinations(range(8), 4))
    assert all(m.bit_count() >= 24 for m in longer_masks(0)) and all(m >> 8 & 0xFF == 0xFF for m in longer_masks(0xFF00))


def test_documents(spark):
    texts = [BASE, BASE.upper(), BASE + " tail", BASE.replace("w7 ", "x "), "a b c", "A\tb\nc", None, "", " \n", "word " * 30_000, "ünï \U0001f600 x", BASE[:700], BASE]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "without id", "", 1)]
    found = simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string, uses int").repartition(3)).collect()
    want = components([(i, plain_fingerprint(t)) for i, t in enumerate(texts)])
    assert len(found) == len(rows)
    for r in found:
        text = "without id" if r["doc_id"] is None else texts[r["doc_id"]]
        assert r["fingerprint"] == f"{plain_fingerprint(text):016x}" == f"{fingerprint(text and text.encode()):016x}"
        assert r["component_id"] == (None if r["doc_id"] is None else want[r["doc_id"]])
    assert simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("longest_list", [20_000, 40])
def test_links_of_close_fingerprints(spark, longest_list):
    pick = random.Random(7)
    prints = {pick.getrandbits(64) for _ in range(200)}
    for center in list(prints)[:4]:
        for _ in range(60):
            prints.add(center ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 7))))
    items = [(x - (1 << 64) if x >> 63 else x, x) for x in prints]
    links = link_fingerprints(spark.createDataFrame([(i,) for i, _ in items], "print long"), longest_list)
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i, _ in items} == components(items)


def test_long_list_links():
    pick = random.Random(9)
    prints = np.array(sorted({pick.getrandbits(12) for _ in range(300)}), np.uint64)
    assert len(near_links(prints)) == len(prints) - 1
