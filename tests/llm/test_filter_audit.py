"""The filter audit against applying every order of the filters one by one."""

from itertools import permutations

from streamwise.llm.filter_audit import audit_filters, path_counts

LONG = " ".join(f"w{i}" for i in range(120))
ROWS = [
    (1, LONG, "en"), (2, LONG, "de"), (3, LONG, "en"), (4, "short", "en"), (5, "short", None), (6, None, "en"), (7, "", None),
    (8, "word " * 200, "en"), (9, LONG.upper(), "de"), (10, LONG + " a#b", "de"), (11, "A $ b", "en"), (12, LONG.upper() + " %", "en"),
    (13, "a b \x0b c", ""), (14, "word " * 50_000, "fr"),
]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (6, 1, None), (8, None, 1), (9, 1, 0), (99, 1, 1), (9, 1, 0)]


def failing(rows):
    """Letters of the filters that each text fails."""
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        yield {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((other or "") == text and i < doc_id for i, other, _ in rows),
        }


def test_every_order(spark):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in ROWS], "doc_id long, text string, lang string, good string, fails int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    marks = {i: (q == 1, t == 1) for i, q, t in LABELS}
    want, removed_by = {}, {}
    for part in {r[2] or "" for r in ROWS}:
        own = [(r[0], f) for r, f in zip(ROWS, failing(ROWS)) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                lost = [i for i, f in left if f[letter]]
                gone = sum(f[letter] for _, f in own) - len(lost)
                left = [(i, f) for i, f in left if not f[letter]]
                only = sum(f[letter] and sum(f.values()) == 1 for _, f in own)
                good, toxic = (sum(marks.get(i, (0, 0))[k] for i in lost) for k in (0, 1))
                want[part, "".join(order), step] = [len(left), len(lost), gone, only, good, toxic]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(lost)
    rows = audit_filters(docs, labels).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert list(r[3:9]) == want[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, LONG, "en"), (None, LONG, "en"), (1, LONG, "en"), (1, LONG, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = audit_filters(docs, labels).where("filter_order = 'ABCDE' AND step = 5").first()
    assert (last["kept"], last["removed"]) == (1, 3)
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_paths():
    reaching, leaving = path_counts(5)
    assert leaving[0] == reaching[31] == 120 and reaching[0b00111] == 6 and leaving[0b00111] == 2
