"""Personal data in texts: rules for well-formed numbers and addresses, and a trained tagger for other spellings.

The tagger reads the surroundings of every digit and at-sign, since each kind of personal data here holds one.
Long stretches are read in overlapping windows. The windows' scores are averaged, weighted towards their
middles, and one best path is then decoded over the whole stretch, so no span ends at a window's edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from meteoflow.llm import corpus
from meteoflow.llm.tagger import Tagger, symbols

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 48, 24, 12

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("kind", IntegerType()), StructField("end", IntegerType()), StructField("learned", BooleanType())]))

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NEAR = re.compile(r"[0-9@](?:[^0-9@]{0,12}[0-9@])*")
_SPACE = re.compile(r"\s")
_BETWEEN = re.compile(r"(?<=\w)@(?=\w)")
#: The two sides of an address in any script, the first one read backwards.
_LOCAL, _HOST = re.compile(r"[\w.%+-]*"), re.compile(r"[\w.-]*")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def by_rule(text: str) -> list[tuple[int, int, int]]:
    """Well-formed personal data: (start, kind, end), in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """The surroundings of digits and at-signs: everything up to the next white space, and a margin."""
    words: list[list[int]] = []
    done = 0
    for m in _NEAR.finditer(text):
        if m.end() <= done:
            continue
        before = text[done : m.start()]
        start = m.start() - (len(before.rsplit(None, 1)[-1]) if before and not before[-1].isspace() else 0)
        space = _SPACE.search(text, m.end())
        end = space.start() if space else len(text)
        if words and start <= done:
            words[-1][1] = end
        else:
            words.append([start, end])
        done = end
    return [(max(0, a - MARGIN), min(len(text), b + MARGIN)) for a, b in words]


def _window(codes: np.ndarray, start: int, fill: int = 0) -> np.ndarray:
    own = codes[start : start + WINDOW]
    return np.concatenate([own, np.full(WINDOW - len(own), fill, np.int64)])


def respelled(kind: int, span: str) -> list[str]:
    """Other usual spellings of a labelled span, so that the tagger learns more than the rules know."""
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        at = span.index("@")
        places = [at // 2, at + 2, at + 1 + (len(span) - at) // 2]  # letters of other scripts may stand anywhere
        return [f"{span[:i]}ü{span[i:]}" for i in places] + [f"{span[: at + 2]}ü{span[at + 2 : at + 4]}-{span[at + 4 :].lstrip('.-')}"]
    if kind == 3 and len(digits) >= 10:
        area, middle, end = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {middle}-{end}", f"{area}-{middle}-{end}", f"{area}.{middle}.{end}"]
    if kind == 2 and len(digits) == 16:
        return [".".join(re.findall("....", digits))]
    return []


def lookalikes(kind: int, span: str) -> list[str]:
    """Dates of a phone number's digits, which are no personal data."""
    digits = re.sub("[^0-9]", "", span)
    return [f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", f"{digits[:2]}.{digits[2:4]}.{digits[4:8]}"] if kind == 3 else []


def examples(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of character classes with a tag for each character: 0, or one more than the kind of span it lies in.

    An at-sign between letters that no rule covers may belong to an address in another spelling. Its
    surroundings are left out, as they would teach the tagger to miss such addresses.
    """
    spans = by_rule(text)
    for lo, hi in stretches(text):
        if any(not any(a <= m.start() < b for a, _, b in spans) for m in _BETWEEN.finditer(text, lo, hi)):
            continue
        own = [s for s in spans if s[0] >= lo and s[2] <= hi]
        variants = [(text[lo:hi], [(a - lo, k, b - lo) for a, k, b in own])]
        for a, k, b in own[:1]:
            for other in respelled(k, text[a:b]):
                variants.append((text[lo:a] + other + text[b : b + MARGIN], [(a - lo, k, a - lo + len(other))]))
            for other in lookalikes(k, text[a:b]):
                variants.append((text[lo:a] + other + text[b : b + MARGIN], []))
        for words, marked in variants:
            tags, codes = np.zeros(len(words), np.int64), symbols(words)
            for a, k, b in marked:
                tags[a:b] = k + 1
            yield _window(codes, 0), _window(tags, 0)


def train(docs: DataFrame, sample: int = 3000, windows: int = 4000) -> Tagger | None:
    """Trains on the rules' spans in about `sample` documents, chosen by a hash of doc_id; at most `windows` windows reach the driver."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else docs

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column("text").to_pylist() if t for e in examples(t)]
            yield pa.RecordBatch.from_arrays([pa.array([c.astype(np.uint8).tobytes() for c, _ in found], pa.binary()), pa.array([t.astype(np.uint8).tobytes() for _, t in found], pa.binary())], names=["codes", "tags"])

    found = chosen.select("text").mapInArrow(scan, "codes binary, tags binary").orderBy(F.xxhash64("codes", "tags"), "codes").limit(windows).toArrow()
    codes, tags = (np.frombuffer(b"".join(found.column(c).to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("codes", "tags"))
    if not tags.any():
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(codes, tags)
    return tagger


def tag_stretches(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """Tags of every character, decoded over whole stretches from overlapping windows."""
    codes = [symbols(t) for t in texts]
    starts = [(i, s) for i, c in enumerate(codes) for s in range(0, max(1, len(c) - WINDOW + STRIDE), STRIDE)]
    sums = [np.zeros((len(c), len(KINDS) + 1), np.float32) for c in codes]
    weights = [np.zeros((len(c), 1), np.float32) for c in codes]
    middle = (1 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])).astype(np.float32)[:, None]
    for at in range(0, len(starts), 2048):
        part = starts[at : at + 2048]
        for (i, s), scores in zip(part, tagger.scores(np.stack([_window(codes[i], s) for i, s in part])), strict=True):
            size = min(WINDOW, len(codes[i]) - s)
            sums[i][s : s + size] += scores[:size] * middle[:size]
            weights[i][s : s + size] += middle[:size]
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    lengths = np.array([len(c) for c in codes])
    for size in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == size)
        for i, tags in zip(own.tolist(), tagger.decode(np.stack([sums[i] / weights[i] for i in own])), strict=True):
            out[i] = tags
    return out


def _plausible(kind: int, span: str) -> bool:
    """Tells whether a tagged span can be what its tag says. Card numbers must pass their checksum in any spelling."""
    digits = re.sub("[^0-9]", "", span)
    card = 12 <= len(digits) <= 19 and passes_luhn(digits)
    return (("@" in span and "." in span), (len(digits) >= 4 and span.count(".") == 3), card, 7 <= len(digits) <= 15)[kind] and len(span) < 80


def learned(text: str, areas: list[tuple[int, int]], tags: list[np.ndarray], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The tagger's spans that no rule has found, without white space and signs at their ends. Addresses are taken whole."""
    found = []
    for (lo, _), own in zip(areas, tags, strict=True):
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        for a, b in zip(edges, edges[1:], strict=False):
            if a < b and own[a]:
                kind = int(own[a]) - 1
                at = text.find("@", lo + a, lo + b) if kind == 0 else -1
                if at >= 0:
                    a = at - _LOCAL.match(text[max(lo, at - 80) : at][::-1]).end() - lo
                    b = _HOST.match(text, at + 1).end() - lo
                span = text[lo + a : lo + b]
                start = lo + a + len(span) - len(span.lstrip(" .,-:;|\"'\n"))
                end = lo + a + len(span.rstrip(" .,-:;|\"'\n("))
                inside = re.search(r"\w", text[start - 1 : start] + text[end : end + 1])
                if start < end and not inside and _plausible(kind, text[start:end]) and not any(s < end and start < e for s, _, e in [*known, *found[-1:]]):
                    found.append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Finds e-mail addresses, IP addresses, payment card and phone numbers in every whole text.

    Returns one row per input row: doc_id, text and spans, an array of (start, kind, end, learned) ordered by
    start and then kind (an index into KINDS). `learned` marks what the tagger adds to the rules. Positions
    count code points, ends are exclusive. Null and empty texts have no spans. Other columns are left out.
    Where the table has no labelled span to learn from, the rules stand alone. An empty table gives an empty
    result.
    """
    return _spans(docs.select("doc_id", F.col("text").cast("string").alias("text")))


def _spans(docs: DataFrame) -> DataFrame:
    """The given columns, among them doc_id and text, and the text's spans."""
    tagger = train(docs)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                spans: list[list[dict]] = [[] for _ in range(len(batch))]
                marked = np.flatnonzero(pc.match_substring_regex(batch.column("text"), "[0-9@]").fill_null(False).to_numpy(zero_copy_only=False)).tolist()
                texts = [batch.column("text")[i].as_py() for i in marked]
                areas = [stretches(t) for t in texts]
                tags = iter(tag_stretches(tagger, [t[a:b] for t, own in zip(texts, areas, strict=True) for a, b in own]) if tagger else ())
                for i, text, own in zip(marked, texts, areas, strict=True):
                    known = by_rule(text)
                    more = learned(text, own, [next(tags) for _ in own], known) if tagger else []
                    found = sorted([(*s, False) for s in known] + [(*s, True) for s in more])
                    spans[i] = [dict(zip(("start", "kind", "end", "learned"), s, strict=True)) for s in found]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, "spans"])

    return docs.mapInArrow(scan, StructType([*docs.schema, StructField("spans", SPANS)]))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        new = F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(kinds, s["kind"]))
        return F.when(s["start"] >= a["at"], F.struct(new.alias("text"), s["end"].alias("at"))).otherwise(F.struct(a["text"].alias("text"), F.greatest(a["at"], s["end"]).alias("at")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, state, step, lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text)))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, their texts masked. A column named n_chars is brought up to date."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = _spans(docs.select("doc_id", F.col("text").cast("string").alias("text"), F.struct("doc_id", *rest).alias("row")))
    found = found.select("doc_id", "row", masked(F.col("text"), F.col("spans")).alias("text"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    kinds = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: ~s["learned"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    found = find_personal_data(corpus.table(spark, tables, "documents"))
    return found.select("doc_id", *map(counted, range(4)), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
