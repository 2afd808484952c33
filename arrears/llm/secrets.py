"""Secret scan: credentials in texts, found by their form and by how random they look.

Some secrets have a telling form: an assignment to a word such as ``password``, an access key's prefix, a long
hexadecimal number. Others are only random. Every long unbroken token is therefore taken as a number in the
smallest encoding that has all its characters (hexadecimal, base 32 or base 64), and three tests ask whether its
digits could be random: chi-squared for their even use, the number of runs above and below the middle, and the
correlation of neighbours. Their p-values are combined into one.

Long ordinary words pass such tests by chance, short ones more often than long ones. So each token has a decoy
of the same length, made of the letters in front of it, and the same tests are run on it. Within a band of lengths, the
share of decoys among all that pass a threshold tells how many discoveries are false, and the lowest threshold
that keeps this share small is used.

All functions are column expressions; only one small table of counts is worked out between the two steps.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.tables import documents
from arrears.session import stored

#: Kinds of secrets with their patterns and the fewest characters of the last group, in the order of reports.
FORMS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
#: The kind of a span that only the tests find.
RANDOM = "random"
TOKEN = r"([A-Za-z0-9+/_-]{20,}={0,2})"

#: Encodings from the smallest alphabet to the largest; digits stand in the order of their values.
ENCODINGS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
)
#: First lengths of the bands in which false discoveries are counted.
BANDS = (20, 24, 32, 48, 80)
THRESHOLDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)
FALSE_SHARE = 0.05

_BLOCK = 64


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v)


def _running_totals(values: Column) -> Column:
    """The sum up to each element; sums of whole blocks keep the work low in long arrays."""

    def totals(blocks: Column) -> Column:
        before = F.transform(blocks, lambda b, i: _sum(F.slice(blocks, F.lit(1), i)))
        return _let(before, lambda earlier: F.transform(values, lambda v, i: F.get(earlier, F.floor(i / _BLOCK).cast("int")) + _sum(F.slice(values, i - i % _BLOCK + 1, i % _BLOCK + 1))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    return _let(F.transform(starts, lambda s: _sum(F.slice(values, s, F.lit(_BLOCK)))), totals)


def _matches(text: Column, pattern: str, found: Callable[[Column, Column, Column, Column], Column], kind: str) -> Column:
    """``found(start, end, group, text before)`` of each match, an array of the type ``kind``; places count characters from 0."""

    def placed(whole: Column, gaps: Column) -> Column:
        groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
        ends = _running_totals(F.transform(whole, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long")))
        rows = F.arrays_zip(whole.alias("whole"), groups.alias("group"), ends.alias("end"))
        return F.transform(rows, lambda r, i: found(r["end"] - F.length(r["whole"]), r["end"], r["group"], F.get(gaps, i)))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(matches, lambda m: F.when(F.size(m) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(m, gaps))).otherwise(F.array().cast(f"array<{kind}>")))


def _two_sided(z: Column) -> Column:
    """Chance that a normal variable is further from 0 than ``z``, by a logistic approximation."""
    return 2 / (1 + F.exp(F.least(1.5976 * F.abs(z) + 0.07056 * F.pow(F.abs(z), F.lit(3.0)), F.lit(600.0))))


def _battery(values: Column, base: Column) -> Column:
    """Combined p-value of the three tests for digits ``values`` (from 0) in the given base."""
    n, middle = F.size(values).cast("double"), (base - 1) / 2.0
    state = lambda last, run, squares: F.struct(last.cast("int").alias("last"), run.cast("double").alias("run"), squares.cast("double").alias("squares"))
    # The square of a count grows by 2k+1 with the next equal digit.
    equal = lambda a, v: F.when(a["last"] == v, state(v, a["run"] + 1, a["squares"] + 2 * a["run"] + 1)).otherwise(state(v, F.lit(1), a["squares"] + 1))
    squares = F.aggregate(F.array_sort(values), state(F.lit(-1), F.lit(0), F.lit(0)), equal, lambda a: a["squares"])
    neighbours = F.arrays_zip(F.slice(values, F.lit(1), F.size(values) - 1).alias("a"), F.slice(values, F.lit(2), F.size(values)).alias("b"))
    total = lambda term: F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + term(p).cast("double"))
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
    spread = 2.0 / (9 * (base - 1))
    even = (F.pow(F.greatest(base * squares / n - n, F.lit(0.0)) / (base - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    runs = (total(lambda p: (p["a"] > middle) != (p["b"] > middle)) - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = total(lambda p: (p["a"] - middle) * (p["b"] - middle)) / ((base * base - 1) / 12.0) / F.sqrt(n - 1)
    # Fisher: half the statistic of three p-values, which has six degrees of freedom.
    half = -(F.log(_two_sided(F.greatest(even, F.lit(0.0)))) + F.log(_two_sided(runs)) + F.log(_two_sided(serial)))
    return _let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def randomness(token: Column) -> Column:
    """Chance that random digits look less random than the token's, in the smallest encoding that fits; 0 for plain decimal numbers."""
    bare = F.rtrim(token, F.lit("="))
    fits = lambda digits: F.length(F.translate(bare, digits, "")) == 0
    alphabet = F.when(fits(string.digits), None)
    for digits in ENCODINGS:
        alphabet = alphabet.when(fits(digits), digits)
    symbols = lambda a: F.transform(F.split(bare, ""), lambda c: F.instr(a, c) - 1)
    tested = lambda a: F.when(a.isNull() | (F.length(bare) < 3), 0.0).otherwise(_let(symbols(a), lambda v: _battery(v, F.length(a))))
    return _let(alphabet, tested)


def _decoy(before: Column, length: Column) -> Column:
    """The last ``length`` letters and digits of the text before a token; null if there are fewer."""
    near = F.regexp_replace(F.substr(before, F.greatest(F.length(before) - 3 * length, F.lit(0)) + 1), "[^A-Za-z0-9]", "")
    return F.when(F.length(near) >= length, F.substr(near, F.length(near) - length + 1))


SPAN = "struct<start:bigint,kind:int,end:bigint>"
CANDIDATE = "struct<start:bigint,end:bigint,token:bigint,band:int,p:double,decoy_p:double>"


def _form_spans(text: Column) -> Column:
    def of_form(number: int, pattern: str, least: int) -> Column:
        span = lambda start, end, group, _: F.when(F.length(group) >= least, F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.filter(_matches(text, pattern, span, SPAN), lambda s: s.isNotNull())

    return F.array_sort(F.concat(*[of_form(n, pattern, least) for n, (_, pattern, least) in enumerate(FORMS)]))


def _candidates(text: Column) -> Column:
    def candidate(start: Column, end: Column, token: Column, before: Column) -> Column:
        length = F.length(token)
        band = sum((F.when(length >= b, 1).otherwise(0) for b in BANDS[1:]), F.lit(0))
        return F.struct(
            start.alias("start"), end.alias("end"), F.xxhash64(token).alias("token"), band.cast("int").alias("band"),
            randomness(token).alias("p"), F.coalesce(randomness(_decoy(before, length)), F.lit(0.0)).alias("decoy_p"),
        )

    formed = "^" + "$|^".join(pattern for _, pattern, _ in FORMS[1:]) + "$"
    tokens = _matches(text, TOKEN, lambda start, end, group, before: F.when(~group.rlike(formed), candidate(start, end, group, before)), CANDIDATE)
    return F.filter(tokens, lambda t: t.isNotNull())


def thresholds(candidates: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each band of lengths, the lowest threshold with at most ``false_share`` decoys for each token above it.

    Each different token counts once. Bands without such a threshold are left out. The driver gets one row a band.
    """
    each = candidates.groupBy("token").agg(F.first("band").alias("band"), F.max("p").alias("p"), F.max("decoy_p").alias("decoy_p"))
    above = [F.count_if(F.col(c) > t).alias(f"{c}{i}") for i, t in enumerate(THRESHOLDS) for c in ("p", "decoy_p")]
    found = {}
    for row in each.groupBy("band").agg(*above).collect():
        passing = [t for i, t in enumerate(THRESHOLDS) if row[f"p{i}"] and row[f"decoy_p{i}"] <= math.floor(false_share * row[f"p{i}"])]
        if passing:
            found[row["band"]] = passing[0]
    return found


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per input row: the id and ``spans``, ordered by start, then kind: ``kind`` (a number in ``FORMS``, the next one for
    random tokens), ``start`` and ``end`` in characters.

    A null or empty text has no spans; repeated rows and null ids are reported as they come; an empty table gives an
    empty result. Other columns are not read. The spans found are stored once, the texts are read once.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scanned = stored(docs.select(F.col(id_column).alias("id"), _form_spans(text).alias("spans"), _candidates(text).alias("candidates")))
    least = thresholds(scanned.select(F.inline("candidates")), false_share)
    passes = lambda c: F.coalesce(*[F.when(c["band"] == band, c["p"] > t) for band, t in least.items()], F.lit(False))
    random = F.transform(F.filter("candidates", passes), lambda c: F.struct(c["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), c["end"].alias("end")))
    return scanned.select(F.col("id").alias(id_column), F.array_sort(F.concat("spans", random)).alias("spans"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: how many secrets of each form it holds, a digest of their spans, and all spans as text."""
    names = F.array(*[F.lit(name) for name, _, _ in FORMS], F.lit(RANDOM))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda n: F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long")
    counts = [of_kind(n).alias(f"n_{name}") for n, (name, _, _) in enumerate(FORMS)]
    formed = F.filter("spans", lambda s: s["kind"] < len(FORMS))
    return scan_secrets(documents(spark, folder)).select("doc_id", *counts, F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
