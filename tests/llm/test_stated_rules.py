"""Text operators against plain Python forms of the rules that they state."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from streamwise.llm import language_id, language_model, mixing, secret_scan


def shared_out(sizes, weights, total, most):
    """Shares of ``total`` by weight; what exceeds ``most`` times a size goes to the others."""
    target, open_ones, left = {}, set(sizes), total
    while open_ones:
        level = left / sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if level * weights[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if s in full else level * weights[s] for s in full or open_ones}
        left -= sum(target[s] for s in full)
        open_ones = open_ones - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [(100, 100, 100), (5, 400, 60, 1), (1000, 3), (7,), (10, 0, 500, 20, 20, 300)])
def test_targets_of_sources(spark, sizes):
    names = [*"abcdefgh"[:len(sizes) - 1], None]
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate(zip(sizes, names))]
    found = mixing.mix_rates(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.repeating_weights(3, 1, 2)).collect()
    want = shared_out(dict(zip(names, sizes)), {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes), 2)
    assert all(math.isclose(r["target"], want[r["source"]], abs_tol=1e-9) for r in found) and len(found) == len(sizes)


def test_base_scores_of_the_word_model(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choice(["a", "B", "b", "cc", "D", "ü", "Ü"]) for _ in range(pick.randrange(40))) for _ in range(60)] + [None, "", "new words", "a  b\n"]
    held = [i % 7 == 2 for i in range(len(texts))]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for own, out in zip(tokens, held) if not out for w in own)
    total = sum(counts.values())
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held))], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs.repartition(3)).collect()}
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)


def discounts_of(counts):
    """What is left of counts 1 to 5 by Good-Turing, by way of Katz; half a count is taken off where that fails."""
    n = Counter(counts)
    excess = 6 * n[6] / n[1] if n[1] else 1
    found = {r: ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess) if n[r] and excess < 1 else 0 for r in range(1, 6)}
    return {r: d if 0 < d < 1 else 1 - 0.5 / r for r, d in found.items()}


class PlainBackoff:
    """Word pairs with backoff to words, one text after the other."""

    def __init__(self, texts):
        self.words, self.after, self.chances = Counter(w for t in texts for w in t), defaultdict(Counter), {}
        for text in texts:
            for u, v in zip(["start", *text], text):
                self.after[u][v] += 1
        self.pair_left = discounts_of([c for own in self.after.values() for c in own.values()])
        left, total = discounts_of(self.words.values()), sum(self.words.values())
        kept = {w: left.get(c, 1) * c / total for w, c in self.words.items()}
        self.unknown = max(1 - sum(kept.values()), 1 / (total + 1))
        self.alone = {w: (1 - self.unknown) * k / sum(kept.values()) for w, k in kept.items()}

    def follow(self, u):
        """Chances of seen followers, and what the chance of any other word is multiplied by."""
        if u not in self.chances:
            own = self.after.get(u, {})
            total = sum(own.values())
            kept = {v: self.pair_left.get(c, 1) * c / total for v, c in own.items()}
            free = max(1 - sum(kept.values()), 1 / (total + 1))
            self.chances[u] = {v: (1 - free) * k / sum(kept.values()) for v, k in kept.items()}, free / (1 - sum(self.alone[v] for v in own))
        return self.chances[u]

    def chance(self, v, u):
        seen, weight = self.follow(u)
        return seen[v] if v in seen else weight * self.alone.get(v, self.unknown)


def test_backoff_scores_of_the_word_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWNED_TOKENS", 3_000)  # several partitions of counts
    pick = random.Random(9)
    texts = [" ".join(f"w{int(pick.paretovariate(0.6)) % 4000}" for _ in range(pick.randrange(120))) for _ in range(250)] + [None, "", "never seen w1", "w1 w2 w1 w2"]
    texts += texts[:20]
    held = [i % 7 == 2 for i in range(len(texts))]
    tokens = [[*(t or "").split(), "end"] for t in texts]
    model = PlainBackoff([own for own, out in zip(tokens, held) if not out])
    for u in ["start", "w1", "w2", *list(model.after)[:300:10]]:
        assert math.isclose(sum(model.chance(v, u) for v in [*model.words, "unknown"]), 1, abs_tol=1e-9)
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held))], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs.repartition(4)).collect()}
    for i, own in enumerate(tokens):
        assert math.isclose(found[i], sum(math.log10(model.chance(v, u)) for u, v in zip(["start", *own], own)), rel_tol=1e-9), i


def test_known_patterns_of_secrets(spark):
    # Made-up strings that look like credentials or nearly so.
    pick = random.Random(6)
    parts = ["password", "Passwd", "token", "api_key", "APIKEY", "secret", "=", ": ", ":=", "'", '"', " ", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef",
             "deadbeef", "x1/y+z=", "é", "short", "\n", "a.b-c_d"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 14))) for _ in range(800)]
    rules = [(re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
             (re.compile("(AKIA[A-Z0-9]+)"), 18), (re.compile("([0-9a-f]+)"), 16)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {r["doc_id"]: r["found"] for r in secret_scan.find_secrets(rows).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (rule, least) in enumerate(rules) for m in rule.finditer(text) if len(m[1]) >= least)
        assert [(s["start"], s["order"], s["end"]) for s in found[i] if s["order"] < 3] == want, text


def test_numerals_are_no_letters(spark):
    train = spark.createDataFrame([(i, ("the cat " if i % 2 else "die Katze ") * 3, "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½ ²³ ② 12 _"), (2, "½ the cat")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(odd, language_id.train_language_model(train)).collect()}
    assert found == {1: "und", 2: "en"}


def test_random_keys_among_ordinary_names(spark):
    # Made-up keys and names.
    pick = random.Random(12)
    words = "python dev usr local include user account http server config value index table read write backup image release order the next".split()
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def name():
        own = [pick.choice(words) for _ in range(pick.randrange(4, 9))]
        own[pick.randrange(len(own))] += pick.choice(["", "", "2", "64", "2024"])
        style = pick.randrange(4)
        return "".join(w.capitalize() for w in own) if style == 0 else ("/", "_", "-")[style - 1].join(own)

    names = {n for n in (name() for _ in range(1500)) if len(n) >= 16} | {"python3-dev/usr/local/include", "4390698575873170", "2024-01-15T10-22-33", "a" * 5000}
    keys = {"".join(pick.choice(symbols) for _ in range(n)): n for n in (16, 20, 24, 32, 43, 64) for _ in range(40)}
    rows = [(i, f"see {t} there") for i, t in enumerate(sorted(names) + sorted(keys))] + [(-1, None), (-2, ""), (0, "again"), (7, "see " + "".join(pick.choices(symbols, k=300_000)))]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, found string, tried string").repartition(3)
    found = [s["value"] for r in secret_scan.find_secrets(docs).collect() for s in r["found"] if s["order"] == 3]
    wrong = [f for f in found if f in names]
    assert len(wrong) <= secret_scan.FALSE_DISCOVERIES * len(found), wrong
    recall = {n: sum(f in keys and keys[f] == n for f in found) / 40 for n in (16, 20, 24, 32, 43, 64)}
    assert min(recall[n] for n in (32, 43, 64)) >= 0.9 and recall[24] >= 0.7, recall
