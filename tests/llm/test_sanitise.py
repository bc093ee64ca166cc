"""Personal data and revealing words, on small made-up rows (no real person's data)."""

import re

import numpy as np
import pytest

from postpulse.llm import sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def counts(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) < 256 for x in found.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def by_hand(text):
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if counts(kind, m[0])
    ]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_personal_data_matches_plain_patterns(spark):
    """Made-up addresses and numbers, whole and broken, in random order."""
    draw = np.random.default_rng(8)
    parts = ["a.b@c-d.ef", "x@y", "@", "a@b.c@d.e", "_u+v%@h.i.", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.04"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "7", " ", "+49 (30) 123-4567", "+1", "(", "é", "😀", "-", "12345678901234567890123", "+"]
    texts = ["".join(draw.choice(parts, draw.integers(1, 9))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000, "1" * 200_000, "+1" + "(" * 200_000, "a@" * 50_000, "1." * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", sanitise.personal_data("text").alias("spans"))
    for row in rows.collect():
        if row.text is None or len(row.text) < 1000:
            assert [tuple(s) for s in row.spans] == by_hand(row.text), row.text


@pytest.fixture(scope="module")
def cleaned(spark):
    """Texts in which one made-up name stands beside a made-up address, and common words do too."""
    draw = np.random.default_rng(9)
    filler = lambda n: " ".join("".join(draw.choice(list("abcdé"), 4)) for _ in range(n))
    rows = [(i, f"{filler(9)} ask Zorvath at zed@example.com or the desk {filler(20)}", "x") for i in range(8)]
    rows += [(100 + i, f"{filler(5)} ask the desk or Mirka at {filler(9)}", "x") for i in range(300)]
    rows += [(500, f"é😀 later Zorvath, left. {filler(4)}", None), (501, None, "x"), (502, "", "x"), (None, "Zorvath", "x")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, spans string")
    return {(r.doc_id, r.text): r for r in sanitise.sanitised(docs).collect()}


def test_revealing_words_are_masked_everywhere(cleaned):
    assert len(cleaned) == 312
    for (doc_id, text), row in cleaned.items():
        kinds = [s.kind for s in row.spans]
        if text and "Zorvath" in text:
            place = next(s for s in row.spans if s.kind in ("generalised", "removed"))
            assert text[place.start : place.end] == "Zorvath" and "Zorvath" not in row.clean_text
            assert ("[email]" in row.clean_text) == ("@" in text) == ("email" in kinds)
        else:
            assert kinds == [] and row.clean_text == text


def test_words_seen_with_an_entity_in_few_texts_or_in_copies_stay(spark):
    rows = [(i, f"ask Zorvath at zed@example.com {'now ' * (i % 3)}") for i in range(30)] + [(50 + i, f"other {i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {s.kind for r in sanitise.sanitised(docs).collect() for s in r.spans} == {"email"}


def test_no_documents(spark):
    assert sanitise.sanitised(spark.createDataFrame([], "doc_id long, text string")).collect() == []
