"""Periodic runs and longest common extensions against plain Python."""

import random

import numpy as np

from streamwise.llm.periodic_runs import collapsed, find_runs, periodic_runs, summarize_runs
from streamwise.llm.recompression import Grammar


def plain_runs(words):
    """All runs by comparing every word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if end > i and length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def random_words(pick):
    words = [pick.randrange(pick.randint(1, 4)) for _ in range(pick.choice([0, 1, 5, 6, 7, 30, 150]))]
    if len(words) > 10 and pick.random() < 0.5:
        at, period = pick.randrange(len(words)), pick.randint(1, 12)
        words = [words[i] if i < at else words[min(at + (i - at) % period, len(words) - 1)] for i in range(len(words))]
    return words


def test_runs_equal_plain_search():
    pick = random.Random(2)
    for _ in range(300):
        texts = [random_words(pick) for _ in range(pick.randint(1, 6))]
        for words, runs in zip(texts, periodic_runs([np.array(t, np.int64) for t in texts])):
            assert [tuple(r) for r in runs.tolist()] == plain_runs(words)
            named = [b"%d" % w for w in words]
            assert collapsed(named, runs).decode() == plain_collapsed([w.decode() for w in named], runs.tolist())


def test_extensions_equal_plain_comparison():
    pick = random.Random(4)
    for _ in range(100):
        line = [*random_words(pick), *random_words(pick), 9]
        if len(line) < 2:
            continue
        pairs = [pick.sample(range(len(line)), 2) for _ in range(30)]
        a, b = np.array(pairs).T
        want = [next(n for n in range(len(line)) if max(i, j) + n == len(line) or line[i + n] != line[j + n]) for i, j in pairs]
        assert Grammar(np.array(line)).extensions(a, b).tolist() == want


def test_documents(spark):
    texts = ["a b c " * 5 + "end", "x " * 7, "x " * 5, None, "", " \t", "Go go " * 4, "one " + "ü \U0001f600 " * 4, "a b " * 60_000, "a b c " * 5 + "end"]
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(texts)] + [(None, "q " * 9, 0, "")], "doc_id long, text string, length long, runs string")
    rows = {r["doc_id"]: r for r in find_runs(docs.repartition(2)).collect()}
    assert len(rows) == len(texts) + 1 and len(rows[None]["runs"]) == 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = [(0, 120_000, 2)] if i == 8 else plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == want
        assert rows[i]["collapsed"] == ("a b" if i == 8 else plain_collapsed(words, want))
    first = summarize_runs(find_runs(docs)).where("doc_id = 0").first()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (1, 0, 15, 3, 5000)
    assert summarize_runs(find_runs(docs)).where("doc_id = 3").first()["length"] is None
    assert find_runs(docs.limit(0)).count() == 0
