"""Secrets in text: known forms, and strings that pass a battery of randomness tests.

Keys and passwords are drawn at random, ordinary identifiers are not.  Each long
string of code characters is read in the smallest alphabet that holds it and
tested for an even use of the alphabet (chi-squared), for the number of runs
above and below the middle of the alphabet, and for correlation between
neighbours.  Alphabets list letters by their frequency in ordinary words: random
keys pass in any order, while words stay at the front and fail all three tests.  The three p-values are combined, and a step-up procedure within
each encoding and length decides which strings are too regular to be random.
Judging each length by itself keeps the many short strings, on which the tests
have little power, from setting the bar for long ones.

Most strings without a digit are words.  They have to look random by a rule that
depends on no other string: their letters must be rare ones on average.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import write_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
#: The share of wrong decisions that is accepted among strings found too regular.
FALSE_DISCOVERIES = 0.02
_DIGITS = "0123456789"
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Alphabets of keys, each before those that contain it.
ALPHABETS = (
    ("decimal", _DIGITS),
    ("hex", _DIGITS + "abcdef"), ("hex", _DIGITS + "ABCDEF"),
    ("base32", _LETTERS + "234567"), ("base32", _LETTERS.upper() + "234567"),
    ("base36", _LETTERS + _DIGITS), ("base36", _LETTERS.upper() + _DIGITS),
    ("base62", _LETTERS + _LETTERS.upper() + _DIGITS),
    ("base64", _LETTERS + _LETTERS.upper() + _DIGITS + "+/"),
)
#: Mean place of letters in the order of their frequency: about 6 in words and 12.5 in random strings.
RANDOM_PLACE = 9.5
#: p-values are counted in steps of a twentieth of a power of ten, up to this many.
P_STEPS = 400
#: The step of FALSE_DISCOVERIES itself, for encodings and lengths with too few strings to set their own.
USUAL_STEP = 34


def _pieces(text: Column, kind: str) -> Column:
    """Each match with the number of characters since the one before: its start follows from a running sum."""
    pattern = PATTERNS[kind]
    cut = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    found = F.transform(cut, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("at"), x["gap"].alias("gap"), x["hit"].alias("hit")))
    none = F.array().cast("array<struct<kind: int, at: int, gap: int, hit: string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["hit"].isNotNull())).otherwise(none)


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least as far from zero, by a logistic approximation."""
    far = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * far + 0.070565 * far * far * far))


def randomness(strings: DataFrame, column: str = "hit") -> DataFrame:
    """Adds ``encoding`` and ``p``: small if the string is too regular for random characters in it.

    Every value that is used several times is a column of its own.  Nested in each
    other, the three tests are a formula of many thousand terms, which takes the
    planning session more memory than all its other queries.
    """
    named = strings.withColumn("__plain", F.regexp_replace(F.translate(column, "-_", "+/"), "=+", ""))
    fits = F.coalesce(*(F.when(F.col("__plain").rlike(f"^[{letters}]*$"), F.lit(i)) for i, (_, letters) in enumerate(ALPHABETS)))
    of_alphabet = lambda part: F.get(F.array(*(F.lit(a[part]) for a in ALPHABETS)), F.col("__fits"))
    named = named.withColumn("__fits", fits).withColumns({"encoding": of_alphabet(0), "__alphabet": of_alphabet(1)})
    coded = named.withColumns({
        "__size": F.length("__alphabet").cast("double"),
        "__codes": F.transform(F.split("__plain", ""), lambda c: (F.instr(F.col("__alphabet"), c) - 1).cast("double"))})
    codes, size, n = F.col("__codes"), F.col("__size"), F.col("__n")
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, F.lit(2), F.size(codes)),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    coded = coded.withColumns({"__n": F.greatest(F.size(codes), F.lit(2)).cast("double"), "__pairs": pairs,
                               "__places": F.transform(codes, lambda c: F.floor(c * 8 / size))})
    cells = [F.size("__places") - F.size(F.array_remove("__places", k)) for k in range(8)]
    # An alphabet whose size is no multiple of 8 has cells of different sizes.
    expected = [n * (F.ceil((k + 1) * size / 8) - F.ceil(k * size / 8)) / size for k in range(8)]
    uneven = sum(((cell - mean) * (cell - mean) / mean for cell, mean in zip(cells, expected)), F.lit(0.0))
    changes = F.size(F.filter("__pairs", lambda x: (x["a"] < size / 2) != (x["b"] < size / 2)))
    middle = (size - 1) / 2
    product = F.aggregate("__pairs", F.lit(0.0), lambda total, x: total + (x["a"] - middle) * (x["b"] - middle))
    # The cube root of a chi-squared value over its 7 degrees of freedom is close to normal.
    tested = coded.withColumns({"__even": (F.pow(uneven / 7, F.lit(1 / 3)) - (1 - 2 / 63)) / (2 / 63) ** 0.5,
                                "__runs": (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4),
                                "__serial": product / ((size * size - 1) / 12) / F.sqrt(n - 1)})
    z = F.col("__even")
    p_even = F.when(z > 0, _two_sided(z) / 2).otherwise(1 - _two_sided(z) / 2)
    tested = tested.withColumn("__joint", -(F.log(p_even) + F.log(_two_sided(F.col("__runs"))) + F.log(_two_sided(F.col("__serial")))))
    joint = F.col("__joint")
    return tested.select(*strings.columns, "encoding", (F.exp(-joint) * (1 + joint + joint * joint / 2)).alias("p"))


def random_letters(string: Column, least: int = 20) -> Column:
    """Whether a string has at least so many letters, and letters as rare as random ones are."""
    letters = F.regexp_replace(F.lower(string), "[^a-z]", "")
    places = F.aggregate(F.split(letters, ""), F.lit(0), lambda total, c: total + F.instr(F.lit(_LETTERS), c) - 1)
    return (F.length(letters) >= least) & (places >= F.length(letters) * RANDOM_PLACE)


def _regular_below(tested: DataFrame) -> DataFrame:
    """Per encoding and length: the p-value step from which strings count as regular.

    The step-up procedure needs only the number of strings at each step, a
    table whose size does not depend on the corpus.
    """
    counts = tested.groupBy("encoding", "length", "step").agg(F.count("*").alias("n"))
    band = Window.partitionBy("encoding", "length")
    smaller = band.orderBy(F.desc("step"))
    passed = F.pow(F.lit(10.0), -F.col("step") / 20) <= FALSE_DISCOVERIES * F.sum("n").over(smaller) / F.sum("n").over(band)
    return (counts.withColumn("passed", passed).where("passed").groupBy("encoding", "length").agg(F.min("step").alias("from_step")))


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of the table with ``spans``: an array of ``start, kind, end``, in order.

    Positions count characters from 0 and ``end`` is exclusive; ``kind`` is a
    position in KINDS.  Matches of one kind do not overlap, those of different
    kinds may.  A null or empty text has no spans.  The text itself is not
    returned; existing columns called ``spans`` are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "spans")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("__none"), *others).alias("other"),
                       F.concat(*(_pieces(text, kind) for kind in KINDS)).alias("pieces"))
    rows = write_table(rows, docs.sparkSession, "secret-pieces")
    before = Window.partitionBy("row", "kind").orderBy("at")
    found = (rows.select("row", F.inline("pieces")).withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(before).cast("int"))
             .withColumn("start", F.col("end") - F.length("hit")))
    known = found.where(F.col("kind") < 3).where(
        (F.col("kind") == 0) & (F.length(F.regexp_extract("hit", PATTERNS["assign"], 2)) >= 8)
        | (F.col("kind") == 1) & (F.length("hit") >= 16) | (F.col("kind") == 2))
    digit = F.col("hit").rlike("[0-9]")
    lettered = found.where(F.col("kind") == 3).where(~digit & random_letters(F.col("hit")))
    tested = (randomness(found.where(F.col("kind") == 3).where(digit))
              .withColumn("length", F.floor(F.log2(F.length("hit").cast("double")) * 2).cast("int"))
              .withColumn("step", F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * 20), F.lit(P_STEPS)).cast("int")))
    tested = write_table(tested.select("row", "start", "kind", "end", "encoding", "length", "step"), docs.sparkSession, "tested-strings")
    random = (tested.join(F.broadcast(_regular_below(tested)), ["encoding", "length"], "left")
              .where(F.col("step") < F.coalesce("from_step", F.lit(USUAL_STEP))))
    place = ["row", "start", "kind", "end"]
    spans = (known.select(*place).union(random.select(*place)).union(lettered.select(*place))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return (rows.select("row", "other").join(spans, "row", "left")
            .select(*(F.col("other")[c].alias(c) for c in others), F.coalesce("spans", none).alias("spans")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each span; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(
        spans, start,
        lambda done, x: F.when(x["end"] <= done["at"], done).otherwise(F.struct(
            x["end"].alias("at"),
            F.when((x["start"] < done["at"]), done["parts"]).otherwise(
                F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))).alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def secret_table(docs: DataFrame) -> DataFrame:
    """Per document: matches of each known form, a digest of their places, and all spans as text."""
    found = secret_spans(docs.select("doc_id", "text"))
    known = F.filter("spans", lambda x: x["kind"] < 3)
    names = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
