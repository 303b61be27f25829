"""Secrets in texts: known key shapes by pattern, unknown ones by sliding-window entropy.

All work is done by Spark SQL expressions. A candidate is a long unbroken string of key characters. A window
slides over it; each step adds one character to the counts, takes one away, and corrects the entropy by those
two counts alone. Hexadecimal strings and mixed ones have thresholds of their own, because sixteen symbols
can't reach the entropy of sixty-four.
"""

from __future__ import annotations

from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import corpus

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Candidates that are no secrets: plain words, numbers, compound words and paths, UUIDs, and documentation samples.
#: No group repeats without bound: Java's patterns recurse for each repetition, which long strings would overflow.
ALLOWED = r"^([A-Za-z]+|[0-9_=+/-]+|(?=[A-Za-z])(?!.*[A-Za-z]{16})[A-Za-z_/+=-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*(?i:example|sample|placeholder|xxxx|0000).*)$"
#: Words of paths and names that mark a sample where they are part of a string, but say nothing about a key next to them.
SAMPLE_WORDS = ("examples", "example", "samples", "sample", "placeholders", "placeholder")
PART = r"[A-Za-z0-9+]{20,}"
WINDOW = 20
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: Code of the character that stands for a count of zero.
ZERO = 48
#: Bits per character from which a window counts as random, by character class.
HEX_BITS, MIXED_BITS = 3.0, 3.7

SPAN = "array<struct<start:int, kind:int, end:int, text:string>>"


def matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Spans (code points, end exclusive) of all matches from left to right; `text` is the match or one of its groups."""
    found, whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The stretches between matches give each match its place.
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), found.alias("found"))
    spans = F.aggregate(
        F.slice(steps, 1, F.size(whole)),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + F.length(s["gap"]) + F.length(s["whole"])).alias("at"),
            F.concat(
                a["spans"],
                F.array(F.struct(
                    (a["at"] + F.length(s["gap"])).alias("start"), F.lit(kind).alias("kind"),
                    (a["at"] + F.length(s["gap"]) + F.length(s["whole"])).alias("end"), s["found"].alias("text"),
                )),
            ).cast(SPAN).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any `width` neighbouring characters.

    Counts are kept as a string with one character per symbol of the alphabet, which is quick to read and
    change in one place. `total` is the sum of count * log2(count); a count's next step changes it by `more`.
    """
    weights = [n * log2(n) if n else 0.0 for n in range(width + 2)]
    more = F.array(*[F.lit(b - a) for a, b in pairwise(weights)])

    def over(symbols: Column) -> Column:
        def slide(a: Column, i: Column) -> Column:
            new, old = F.get(symbols, i), F.get(symbols, i - width)
            gained = F.ascii(F.substring(a["counts"], new, F.lit(1))) - ZERO
            added = F.overlay(a["counts"], F.char(gained + ZERO + 1), new, F.lit(1))
            lost = F.ascii(F.substring(a["counts"], old, F.lit(1))) - ZERO
            return (
                F.when(i < width, F.struct(added.alias("counts"), (a["total"] + F.get(more, gained)).alias("total"), F.when(i == width - 1, a["total"] + F.get(more, gained)).otherwise(a["least"]).alias("least")))
                .when(new == old, a)
                .otherwise(F.struct(
                    F.overlay(added, F.char(lost + ZERO - 1), old, F.lit(1)).alias("counts"),
                    (a["total"] + F.get(more, gained) - F.get(more, lost - 1)).alias("total"),
                    F.least(a["least"], a["total"] + F.get(more, gained) - F.get(more, lost - 1)).alias("least"),
                ))
            )

        start = F.struct(F.lit(chr(ZERO) * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(width * log2(width)).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), start, slide, lambda a: log2(width) - a["least"] / width)

    # The text is split once, and its symbols are bound as the only element of an array, not computed again at every step.
    symbols = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.get(F.transform(F.array(symbols), over), F.lit(0))


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["text"].alias("text")))


def _remainders(candidate: Column, known: Column) -> Column:
    """What is left of a candidate without known spans and sample words; what is still on the allow-list is split at its separators."""

    def blank(text: Column, span: Column) -> Column:
        start, end = F.greatest(span["start"] - candidate["start"], F.lit(0)), F.least(span["end"], candidate["end"]) - candidate["start"]
        return F.concat(F.substring(text, F.lit(1), start), F.repeat(F.lit(" "), end - start), F.substring(text, end + 1, F.length(text)))

    left = F.aggregate(known, candidate["text"], blank)
    for word in SAMPLE_WORDS:
        left = F.regexp_replace(left, f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", " " * len(word))
    # The sign that joined a key to what is gone belongs to neither.
    left = F.regexp_replace(F.regexp_replace(left, r"(?<=\x20)[/=_+-]", " "), r"[/_+-](?=\x20)", " ")
    pieces = F.flatten(F.transform(F.array(left), lambda t: matches(t, CANDIDATE, 3)))
    parts = F.flatten(F.transform(pieces, lambda p: F.when(p["text"].rlike(ALLOWED), _moved(matches(p["text"], PART, 3), p["start"])).otherwise(F.array(p))))
    return _moved(parts, candidate["start"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Finds secrets in every whole text.

    Returns one row per input row: doc_id and spans, an array of (start, kind, end, text) ordered by start and
    then kind (an index into KINDS). Kinds: assign (a value of eight or more characters given to a name such
    as password or token; text is the value), access (access key ids), hex (32 and more hexadecimal digits)
    and entropy (other random-looking strings outside the first three, unless on the allow-list). A known
    secret or a sample word in a longer string does not hide the rest of it. Positions count code points, ends are exclusive. Null and empty texts have no spans. Other columns are left out.
    """
    text = F.col("text")
    docs = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    assign = F.filter(matches(text, ASSIGN, 0, group=2), lambda s: F.length(s["text"]) >= 8)
    found = docs.select("doc_id", F.concat(assign, matches(text, ACCESS, 1), matches(text, HEX, 2)).alias("base"), matches(text, CANDIDATE, 3).alias("candidates"))

    def pieces(c: Column) -> Column:
        known = F.filter("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        return F.when((F.size(known) > 0) | c["text"].rlike(ALLOWED), _remainders(c, known)).otherwise(F.array(c))

    unknown = F.filter(
        F.flatten(F.transform("candidates", pieces)),
        lambda c: ~c["text"].rlike(ALLOWED)
        & (window_entropy(c["text"]) >= F.when(c["text"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)),
    )
    spans = F.when(F.size("candidates") > 0, F.concat("base", unknown)).otherwise(F.col("base"))
    return found.select("doc_id", F.array_sort(spans).alias("spans"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    found = find_secrets(corpus.table(spark, tables, "documents"))

    def counted(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *map(counted, range(3)), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
