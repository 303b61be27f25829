"""How well the tagger finds personal data in spellings that the rules miss. All data here are made up for the test."""

from __future__ import annotations

import random
import re

from meteoflow.llm import personal

WORDS = "please write to the office or call about this order before next week since our team will then be away for some days".split()


def digits(rng, count):
    return "".join(rng.choice("0123456789") for _ in range(count))


def card(rng, valid=True):
    head = "4" + digits(rng, 14)
    return next(head + d for d in "0123456789" if personal.passes_luhn(head + d) == valid)


def around(rng, span):
    before, after = (" ".join(rng.choices(WORDS, k=rng.randint(3, 12))) for _ in range(2))
    return len(before) + 1, f"{before} {span} {after}"


def regular(rng):
    """Spans that the rules find, and numbers that are no personal data."""
    return rng.choice([
        f"{rng.choice(WORDS)}.{rng.choice(WORDS)}{digits(rng, 2)}@mail{digits(rng, 1)}.example.com",
        f"{rng.choice(WORDS)}@{rng.choice(WORDS)}.example.org",
        f"+1 {digits(rng, 3)} {digits(rng, 3)} {digits(rng, 4)}",
        f"+1-{digits(rng, 3)}-{digits(rng, 3)}-{digits(rng, 4)}",
        " ".join(re.findall("....", card(rng))),
        f"10.{rng.randint(0, 255)}.{rng.randint(0, 255)}.7",
        harmless(rng),
    ])


def harmless(rng):
    return rng.choice([
        f"20{digits(rng, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}", digits(rng, rng.randint(1, 6)), f"{digits(rng, 2)}.{digits(rng, 2)} %", f"v{rng.randint(1, 9)}.{digits(rng, 1)}",
        card(rng, valid=False), f"1{rng.randint(0, 9)}:{rng.randint(10, 59)}", f"{digits(rng, 3)},{digits(rng, 3)}", f"#{digits(rng, 8)}",
    ])


def respelled(rng):
    number = card(rng)
    return rng.choice([
        f"({digits(rng, 3)}) {digits(rng, 3)}-{digits(rng, 4)}", f"{digits(rng, 3)}-{digits(rng, 3)}-{digits(rng, 4)}", f"{digits(rng, 3)}.{digits(rng, 3)}.{digits(rng, 4)}",
        ".".join(re.findall("....", number)), f"{rng.choice(WORDS)}@bü{rng.choice(WORDS)}.example.de",
    ])


def test_unusual_spellings_are_found_and_harmless_numbers_left(spark):
    rng = random.Random(8)
    rows = [(i, around(rng, regular(rng))[1]) for i in range(1500)]
    wanted = {}
    for i in range(5000, 5300):
        span = respelled(rng)
        start, text = around(rng, span)
        wanted[i] = (start, start + len(span))
        rows.append((i, text))
    rows += [(i, around(rng, harmless(rng))[1]) for i in range(6000, 6300)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 5000").collect()
    spans = [(r.doc_id, r.text, s.start, s.end) for r in found for s in r.spans if s.learned]
    right = sum(wanted.get(doc) == (a, b) for doc, _, a, b in spans)
    missed = [r.text for r in found if r.doc_id in wanted and wanted[r.doc_id] not in [(s.start, s.end) for s in r.spans]]
    wrong = [text[a:b] for doc, text, a, b in spans if wanted.get(doc) != (a, b)]
    assert right >= 0.9 * len(wanted), missed[:10]
    assert right >= 0.9 * len(spans), wrong[:10]
