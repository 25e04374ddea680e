"""Secrets in texts: known patterns and strings that pass tests of randomness.

Known patterns are assignments to password-like names, access keys and long
hexadecimal strings. Any other run of 16 or more code-like characters is tried
from both sides. A battery of tests asks whether it can be random symbols of
the encoding that its characters suggest: a chi-squared test of uniform
symbols, a runs test around the median and a test of serial correlation. Then
its repeated symbols and its changes between digits, capitals and small letters
are compared with those of ordinary names and words, which repeat more and
change less. Within each class of lengths, the step-up rule for false
discoveries decides which strings are too unusual for a name, so that it bounds
the share of ordinary strings among those reported. Short keys, and keys in one
kind of letters, often look no different from names and are left alone then.

Everything runs on built-in functions. Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep

# Kind, pattern, group whose length counts, least length. A hexadecimal string
# or an access key that is long enough is always a whole run of its characters,
# so their least length can be part of the pattern.
ASSIGN = ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = ("access", r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = ("hex", r"[0-9a-f]{16,}", 0, 16)
CODE_LIKE = ("random", r"[A-Za-z0-9+/_-]{16,}", 0, 16)
KINDS = (ASSIGN, ACCESS, HEX, CODE_LIKE)

FALSE_DISCOVERIES = 0.05
NOT_RANDOM = 0.001  # random strings are less regular than this so rarely
# Ordinary names and words: the chance that two of their symbols are equal, that
# three are (beyond the square of the former), and that the kind of symbol changes
# from one to the next. A capital before a small letter begins a word and is no change.
EQUAL_PAIR, EQUAL_THREE, CHANGE = 0.055, 0.001, 0.15
KIND_CHANGE = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
BINS_PER_TENFOLD, MOST_BINS = 20, 400


def _spans(text: Column, kind: tuple[str, str, int, int]) -> Column:
    """array<struct<start, order, end, value>> of a kind's leftmost matches.

    A match starts after the texts between matches and the matches before it.
    """
    _, pattern, group, least = kind
    order = KINDS.index(kind)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    kind_of = "array<struct<start:int,order:int,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind_of).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), part["value"].alias("value"))
        # A row without a match is the text after the last one.
        fits = F.coalesce(F.length(part["value"]), F.lit(0)) >= least
        return F.struct(end.alias("at"), F.when(fits, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind_of))


def _alphabet_size(value: Column) -> Column:
    """Symbols of the encoding that a string seems to use."""
    return (F.when(value.rlike("^[0-9]+$"), 10)
            .when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(value.rlike("^([a-z]+|[A-Z]+)$"), 26)
            .when(value.rlike("^[A-Z2-7]+$"), 32)
            .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
            .when(value.rlike("^[A-Za-z]+$"), 52)
            .when(value.rlike("^[0-9A-Za-z]+$"), 62)
            .otherwise(64))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once instead of at each element that a lambda visits."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _squares(codes: Column) -> Column:
    """Sum of the squared numbers of times that each symbol occurs."""
    return F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))


def _randomness(codes: Column, size: Column) -> Column:
    """Chance of symbols at least as irregular as ``codes``, if they were random.

    Three tests share the level, hence three times the smallest chance.
    """
    n = F.size(codes).cast("double")
    free = (size - 1).cast("double")
    # The cube root of a chi-squared value over its degrees of freedom is close to normal.
    chi = F.cbrt(F.greatest(_squares(codes) * size / n - n, F.lit(0.0)) / free)
    uniform = _upper_tail((chi - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def irregular(median: Column) -> Column:
        above = F.size(F.filter(codes, lambda x: x >= median)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= median) != (p["b"] >= median)))
        product = 2 * above * (n - above)
        variance = F.greatest(product * (product - n) / (n * n * (n - 1)), F.lit(1e-9))
        return 2 * _upper_tail(F.abs(runs - product / n - 1) / F.sqrt(variance))

    def uncorrelated(mean: Column) -> Column:
        spread = F.greatest(F.aggregate(codes, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean)), F.lit(1e-9))
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) / spread
        return 2 * _upper_tail(F.abs(serial + 1 / n) * F.sqrt(n))

    regular = _with(F.element_at(F.array_sort(codes), F.floor(n / 2).cast("int") + 1), irregular)
    correlated = _with(F.aggregate(codes, F.lit(0.0), lambda s, x: s + x) / n, uncorrelated)
    return F.least(F.lit(1.0), 3 * F.least(uniform, regular, correlated))


def _ordinariness(value: Column, codes: Column) -> Column:
    """Chance that an ordinary name repeats symbols as rarely and changes their kind as often as ``value``."""
    n = F.length(value).cast("double")
    pairs = n * (n - 1) / 2
    spread = F.sqrt(pairs * EQUAL_PAIR * (1 - EQUAL_PAIR) + n * (n - 1) * (n - 2) * EQUAL_THREE)
    varied = _upper_tail((pairs * EQUAL_PAIR - (_squares(codes) - n) / 2 - 0.5) / spread)

    # Separators join words and say nothing about them.
    bare = F.regexp_replace(value, "[+/_-]", "")
    steps = F.greatest(F.length(bare) - 1, F.lit(1)).cast("double")
    share = F.greatest(F.regexp_count(bare, F.lit(KIND_CHANGE)) - 0.5, F.lit(0.0)) / steps
    # The signed root of the deviance of a binomial count is close to normal.
    deviance = F.when(share > CHANGE, share * F.log(share / CHANGE) + (1 - share) * F.log((1 - share) / (1 - CHANGE))).otherwise(0.0)
    mixed = F.when(share > CHANGE, _upper_tail(F.sqrt(2 * steps * deviance))).otherwise(1.0)
    # The product of two independent chances, as a chance of its own.
    both = F.greatest(varied * mixed, F.lit(1e-300))
    return F.least(F.lit(1.0), both * (1 - F.log(both)))


def _length_class(value: Column) -> Column:
    return F.floor(F.log2(F.length(value).cast("double"))).cast("int")


def _discovery_levels(tried: DataFrame) -> DataFrame:
    """Per length class, the lowest bin from which on strings are no ordinary ones.

    The step-up rule over chances binned by their logarithm: the largest level
    p with p <= FALSE_DISCOVERIES x (strings up to p) / (strings).
    """
    bins = tried.groupBy("length_class", "bin").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("length_class").orderBy(F.desc("bin"))
    whole = Window.partitionBy("length_class")
    ranked = bins.withColumn("below", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(whole))
    held = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_TENFOLD) <= FALSE_DISCOVERIES * F.col("below") / F.col("all")
    return ranked.where(held).groupBy("length_class").agg(F.min("bin").alias("level"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with ``found``: array<struct<start, order, end, value>>.

    ``order`` is the place of the kind in KINDS. Null texts have no secrets.
    Strings that overlap a known pattern's match are not tried again. Columns
    named found, known or tried are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_spans(text, k) for k in (ASSIGN, ACCESS, HEX)])
    rows = docs.drop("found", "known", "tried").withColumn("known", known).withColumn("tried", _spans(text, CODE_LIKE)).drop("text")
    free = F.filter("tried", lambda t: ~F.exists(
        F.col("known"), lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))

    def judged(t: Column) -> Column:
        def judge(codes: Column) -> Column:
            bin_of = F.floor(-F.log10(_ordinariness(t["value"], codes)) * BINS_PER_TENFOLD)
            return F.struct(t.alias("span"), _length_class(t["value"]).alias("length_class"), F.least(bin_of, F.lit(MOST_BINS)).cast("int").alias("bin"),
                            (_randomness(codes, _alphabet_size(t["value"])) > NOT_RANDOM).alias("random"))

        return _with(F.transform(F.split(t["value"], ""), lambda c: F.ascii(c)), judge)

    rows = keep(rows.withColumn("tried", free).withColumn("tried", F.transform("tried", judged)), "secrets")
    levels = _discovery_levels(rows.select(F.explode("tried").alias("t")).select("t.length_class", "t.bin"))
    # A row per power of two that a length can lie in.
    limits = levels.agg(F.map_from_entries(F.collect_list(F.struct("length_class", "level"))).alias("levels"))
    random = F.filter("tried", lambda t: t["random"] & (t["bin"] >= F.element_at(F.col("levels"), t["length_class"])))
    found = F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"])))
    return rows.join(F.broadcast(limits)).withColumn("found", found).drop("known", "tried", "levels")


def _listed(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["order"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    found = find_secrets(documents(spark, base_dir).select("doc_id", "text"))

    def count(kind: tuple) -> Column:
        return F.size(F.filter("found", lambda s: s["order"] == KINDS.index(kind))).cast("long")

    base = _listed(F.filter("found", lambda s: s["order"] != KINDS.index(CODE_LIKE)))
    return found.select(
        "doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"), count(HEX).alias("n_hex"),
        F.sha2(F.encode(base, "UTF-8"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
