"""Finding secrets in text by patterns and by tests of randomness.

Patterns find assigned passwords, access keys and long hexadecimal strings.
Beside these, every long run of code-like characters is tested: its encoding is
inferred from its characters, and three tests (chi-squared of the character
counts, runs about the middle of the alphabet, correlation of neighbours) must
agree that it is random.  Ordinary long words and names also pass now and then,
so a string is reported only if written language is unlikely to make it: to use
such letters, to stay within so narrow an alphabet, to mix digits and cases like
that.  The false discovery rate is controlled over all texts, separately for
short and long strings.

Only Spark's own expressions run on the texts.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, kind: string>>"
ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Encodings from narrow to wide: the pattern of their strings and their alphabet in order.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    (r"^[0-9]+$", DIGITS),
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    (r"^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"", UPPER + LOWER + DIGITS + "-_+/"),
)
# Written language, names and paths as a chain of kinds of characters: how often a kind follows another
# (rows: the kind before; the last row: at the start), and how often a character stands for its kind.
CHARACTERS = (LOWER, UPPER, DIGITS, "-_+/")
FOLLOWS = (
    (0.80, 0.05, 0.03, 0.12),
    (0.45, 0.45, 0.03, 0.07),
    (0.15, 0.10, 0.50, 0.25),
    (0.60, 0.20, 0.15, 0.05),
    (0.60, 0.25, 0.10, 0.05),
)
# Of a thousand letters, from a to z, about the mean of English, French, German and Spanish.
LETTERS = (80, 16, 32, 42, 139, 14, 16, 30, 75, 4, 8, 48, 28, 78, 62, 24, 6, 68, 70, 72, 48, 12, 10, 3, 9, 6)
# A random string fails the battery with this probability.
BATTERY_LEVEL = 1e-4
# Upper ends of the length bands whose discoveries are controlled on their own.
BANDS = (32, 64, 128, 1 << 30)
CHUNK = 256


def _ends(lengths: Column) -> Column:
    """Running totals of an array, made chunk by chunk, so that long arrays take no quadratic time."""

    def totals(values: Column, first: Column) -> Column:
        start = F.struct(first.alias("sum"), F.expr("array()").cast("array<bigint>").alias("all"))
        return F.aggregate(values, start, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.array_append(a["all"], a["sum"] + x).alias("all")), lambda a: a["all"])

    zero = F.lit(0).cast("long")
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(CHUNK)),
                         lambda i: F.slice(lengths, i, CHUNK))
    sums = F.transform(chunks, lambda c: F.aggregate(c, zero, lambda a, x: a + x))
    before = F.concat(F.array(zero), totals(sums, zero))
    return F.flatten(F.transform(chunks, lambda c, i: totals(c, F.get(before, i))))


def _matches(text: Column, pattern: str, found: Column | None = None) -> Column:
    """``start, end, match, value`` of every match; ``value`` is the match, or the item of ``found``.

    Between the matches lies what splitting at the pattern leaves, so lengths
    give the places.  Positions count characters, the end is exclusive.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    ends = _ends(F.zip_with(F.slice(gaps, 1, F.size(match)), match,
                            lambda gap, m: (F.length(gap) + F.length(m)).cast("long")))
    parts = F.arrays_zip(ends.alias("end"), match.alias("match"), (match if found is None else found).alias("value"))
    placed = F.transform(parts, lambda x: F.struct(
        (x["end"] - F.length(x["match"])).cast("int").alias("start"), x["end"].cast("int").alias("end"),
        x["match"].alias("match"), x["value"].alias("value")))
    none = F.expr("array()").cast("array<struct<start: int, end: int, match: string, value: string>>")
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                   F.lit(kind).alias("kind")))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z, with a small relative error in both tails."""
    x = F.abs(z)
    tail = F.exp(-x * x / 2) / (1.64 * x + F.sqrt(0.76 * x * x + 4))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), 0)


def _language(token: Column) -> Column:
    """Decimal logarithm of the chance that written language of this length is this string."""
    within = (*[[n / sum(LETTERS) for n in LETTERS]] * 2, [0.1] * 10, [0.25] * 4)
    logs = F.lit([log10(follows * share) for row in FOLLOWS
                  for follows, shares in zip(row, within, strict=True) for share in shares])
    every = "".join(CHARACTERS)
    # Where the row of what follows a character begins.
    rows = F.lit([kind * len(every) for kind, letters in enumerate(CHARACTERS) for _ in letters])
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(every), c) - 1)
    return _let(places, lambda x: F.aggregate(
        F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                   lambda a, b: F.get(logs, F.get(rows, a) + b)),
        F.get(logs, F.get(x, 0) + len(CHARACTERS) * len(every)), lambda total, y: total + y))


def _tested(token: Column) -> Column:
    """``random`` (whether the battery lets the string pass) and ``p`` (how likely language looks as random).

    Language reaches a ratio of the chance of a random string to its own of r
    or more with a probability of 1 / r at most (Markov's inequality), also
    when the encoding is picked from several, each of which gets its share.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def count(s: Column) -> Column:
        """Sums over the characters' counts, and over neighbours' places in the alphabet."""
        squares = F.aggregate(F.split(s["a"], ""), F.lit(0.0), lambda total, c: total + F.pow(
            s["n"] - F.length(F.replace(s["t"], c, F.lit(""))), F.lit(2)))
        places = F.transform(F.split(s["t"], ""), lambda c: F.instr(s["a"], c) - (s["k"] + 1) / 2)
        neighbours = _let(places, lambda x: F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                                                       lambda a, b: a * b))
        sums = F.aggregate(neighbours, F.struct(F.lit(0.0).alias("products"), F.lit(0.0).alias("turns")),
                           lambda a, x: F.struct((a["products"] + x).alias("products"),
                                                 (a["turns"] + F.when(x < 0, 1.0).otherwise(0.0)).alias("turns")))
        return F.struct(s["n"].alias("n"), s["k"].alias("k"), (s["k"] * squares / s["n"] - s["n"]).alias("chi"),
                        sums.alias("sums"), _language(s["t"]).alias("language"))

    def score(s: Column) -> Column:
        """Sizes of standard normal values, if the string is random; and ``p``."""
        n, k = s["n"], s["k"]
        spread = 2 / (9 * (k - 1))
        return F.struct(
            # The cube root of chi-squared is nearly normal.  Counters are as far off as words: too even.
            F.abs((F.cbrt(F.greatest(s["chi"], F.lit(0.0)) / (k - 1)) - 1 + spread) / F.sqrt(spread)).alias("uneven"),
            F.abs((s["sums"]["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)).alias("runs"),
            F.abs(s["sums"]["products"] / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
            F.pow(F.lit(10.0), F.least(s["language"] + n * F.log10(k) + log10(len(ENCODINGS)), F.lit(0.0))).alias("p"))

    def combine(z: Column) -> Column:
        """Fisher's sum of the three tests' logarithms."""
        return F.struct((-F.log(2 * _upper_tail(z["uneven"])) - F.log(2 * _upper_tail(z["runs"]))
                         - F.log(2 * _upper_tail(z["serial"]))).alias("x"), z["p"])

    basics = F.struct(token.alias("t"), alphabet.alias("a"), F.length(alphabet).cast("double").alias("k"),
                      F.length(token).cast("double").alias("n"))
    return _let(_let(_let(_let(basics, count), score), combine), lambda s: F.struct(
        (F.exp(-s["x"]) * (1 + s["x"] + s["x"] * s["x"] / 2) > BATTERY_LEVEL).alias("random"), s["p"].alias("p")))


def _candidates(text: Column) -> Column:
    """``start, end, band, p`` of every long string; ``p`` is 1 for those that fail the battery."""
    tested = F.transform(_matches(text, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), _tested(m["match"]).alias("test")))

    def band_of(m: Column) -> Column:
        found = F.lit(len(BANDS) - 1)
        for i in range(len(BANDS) - 2, -1, -1):
            found = F.when(m["end"] - m["start"] < BANDS[i], i).otherwise(found)
        return found

    return F.transform(tested, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), band_of(m).alias("band"),
        F.when(m["test"]["random"], m["test"]["p"]).otherwise(1.0).alias("p")))


def discovery_limits(docs: DataFrame, text: str = "text", rate: float = 0.01) -> list[float]:
    """For each length band, the largest p-value that keeps false discoveries at ``rate``.

    The Benjamini-Hochberg step on p-values rounded up to tenths of their
    decimal logarithm, so that only a few hundred counts leave the executors.
    Every long string counts as a test, also one that fails the battery.
    """
    limits = [0.0] * len(BANDS)
    steps = F.least(F.floor(-10 * F.log10(F.greatest("c.p", F.lit(1e-300)))), F.lit(3000))
    counts = (docs.select(F.explode(_candidates(F.coalesce(F.col(text), F.lit("")))).alias("c"))
              .groupBy(F.col("c.band").alias("band"), steps.alias("step")).count().collect())
    for band in range(len(BANDS)):
        own = sorted(((r.step, r["count"]) for r in counts if r.band == band), reverse=True)
        total, below = sum(n for _, n in own), 0
        for step, n in own:
            below += n
            if 10 ** (-step / 10) <= rate * below / total:
                limits[band] = 10 ** (-step / 10)
    return limits


def with_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets", rate: float = 0.01) -> DataFrame:
    """Adds the spans (``array<struct<start, end, kind>>``) of secrets in each whole text, by start and kind.

    A null or empty text has none.  Spans of different kinds may overlap.  A
    column that already has the name ``secrets`` is replaced; all others stay.
    """
    limits = F.array(*map(F.lit, discovery_limits(docs, text, rate)))
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_matches(whole, ASSIGNED, F.regexp_extract_all(whole, F.lit(ASSIGNED), F.lit(2))),
                        lambda m: F.length(m["value"]) >= 8)
    random = F.filter(_candidates(whole), lambda m: m["p"] <= F.get(limits, m["band"]))
    spans = F.concat(_spans(assigned, KINDS[0]), _spans(_matches(whole, ACCESS_KEY), KINDS[1]),
                     _spans(_matches(whole, HEXADECIMAL), KINDS[2]), _spans(random, KINDS[3]))
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("o"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return docs.withColumn(secrets, F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by a mark; texts without spans stay as they are."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    covered = F.aggregate(secrets, start, lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(a["done"], F.when(s["start"] < a["at"], F.lit("")).otherwise(F.concat(
            F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)))).alias("done"))))
    rest = F.concat(covered["done"], F.substring(text, covered["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
