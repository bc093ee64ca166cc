"""Find and mask personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Masking them is not enough where other words point to them: a name that stands
beside one number all over the corpus still tells whose number it was.  Which
words do so is estimated from the whole corpus.  The information that a word
gives about an entity is their pointwise mutual information; an entity itself
holds the information of its own rarity.  A word that gives away a large share
of that is generalised to its first letter, one that gives away nearly all of it
is removed, wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from postpulse.llm.keyset import key_filter, may_hold
from postpulse.llm.storage import saved
from postpulse.llm.words import ASCII_MARKS, Words, slices, text_bytes, words

# Spans that begin together are listed in this order.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("kind", StringType()))

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Each name runs from the last sign it can't hold, or address, up to its @."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done, "email"
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def numbers(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text):
        if 12 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            yield m.start(), m.end(), "card"
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            yield m.start(), m.end(), "phone"


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def personal_spans(texts: pa.Array) -> list[list[Span]]:
    """Personal data of each text: start, end and kind, in code points."""
    may = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
    found: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(may.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        found[row] = in_order(chain(emails(text), numbers(text)))
    return found


@F.arrow_udf(SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Spans of personal data in a text column; none in a null text."""
    rows = [[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in personal_spans(texts)]
    return pa.array(rows, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})))


def terms(texts: pa.Array) -> Words:
    """Words without regard to the case of A-Z, without ASCII marks."""
    return words(pc.ascii_lower(texts), ASCII_MARKS)


def in_bytes(text: str, places: list[int]) -> list[int]:
    """Where ascending ``places`` (code points) lie in the encoded text."""
    found, done, size = [], 0, 0
    for place in places:
        size += len(text[done:place].encode())
        done = place
        found.append(size)
    return found


def words_around(part: pa.RecordBatch, reach: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, entity and the ``reach`` words on either side of each entity in ``part``."""
    spans = personal_spans(part.column("text"))
    rows = [row for row, own in enumerate(spans) if own]
    texts = part.column("text").take(pa.array(rows, pa.int64()))
    found = terms(texts)
    _, bounds = text_bytes(texts)
    for i, row in enumerate(rows):
        text = texts[i].as_py()
        cuts = sorted({place for a, b, _ in spans[row] for place in (a, b)})
        at = dict(zip(cuts, in_bytes(text, cuts), strict=True))
        own = slice(found.first[i], found.first[i + 1])
        begin, end, keys = found.begin[own] - bounds[i], found.end[own] - bounds[i], found.hashes[own]
        free = np.ones(len(keys), bool)
        for a, b, _ in spans[row]:
            free[np.searchsorted(end, at[a], "right") : np.searchsorted(begin, at[b])] = False
        begin, end, keys = begin[free], end[free], keys[free]
        for a, b, kind in spans[row]:
            before, after = np.searchsorted(end, at[a], "right"), np.searchsorted(begin, at[b])
            value = text[a:b].lower() if kind == "email" else NOT_DIGITS.sub("." if kind == "ip" else "", text[a:b])
            entity = xxhash.xxh3_64_intdigest(f"{kind} {value}".encode())
            yield row, entity, np.concatenate([keys[max(before - reach, 0) : before], keys[after : after + reach]])


def neighbours(docs: DataFrame, reach: int) -> DataFrame:
    """``entity``, ``term`` and ``text_key`` for each word near an entity, once a row of
    ``docs``; an entity itself comes with a null term."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                seen = {(row, entity, term) for row, entity, near in words_around(part, reach) for term in (None, *near.tolist())}
                signed = lambda n: None if n is None else n - (1 << 64) if n >> 63 else n
                row, entity, term = zip(*seen, strict=True) if seen else ((), (), ())
                yield pa.record_batch(
                    {
                        "entity": pa.array(map(signed, entity), pa.int64()),
                        "term": pa.array(map(signed, term), pa.int64()),
                        "text_key": part.column("text_key").take(pa.array(row, pa.int64())),
                    }
                )

    return docs.select("text", "text_key").mapInArrow(look, "entity long, term long, text_key long")


def texts_with(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """In how many rows of ``docs`` (``n_term``) each ``term`` of ``chosen`` occurs."""
    members = key_filter(chosen, "term")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = terms(part.column("text"))
                here = np.flatnonzero(may_hold(members.value, found.hashes))
                once = np.unique(np.stack([found.owner()[here].astype(np.uint64), found.hashes[here]]), axis=1)
                keys, n = np.unique(once[1], return_counts=True)
                yield pa.record_batch({"term": keys.view(np.int64), "n": n})

    found = docs.select("text").mapInArrow(count, "term long, n long")
    return found.groupBy("term").agg(F.sum("n").alias("n_term")).join(chosen, "term", "left_semi")


def revealing_terms(docs: DataFrame, reach: int, least_texts: int, generalise: float, remove: float) -> DataFrame:
    """Terms (hashes) that give away entities, and the ``kind`` of what becomes of them."""
    near = neighbours(docs, reach).groupBy("entity", "term", "text_key").count()
    near = near.groupBy("entity", "term").agg(F.count("*").alias("texts"), F.sum("count").alias("n_both"))
    near = saved(near.where(F.col("texts") >= least_texts), "near-entities")
    entities = near.where("term is null").select("entity", F.col("n_both").alias("n_entity"))
    beside = near.where("term is not null")
    seen = saved(texts_with(docs, beside.select("term").distinct()), "term-counts")
    rows = docs.agg(F.count("*").alias("n"))
    told = F.log2(F.col("n_both") * F.col("n") / F.col("n_entity") / F.col("n_term"))
    share = told / F.nullif(F.log2(F.col("n") / F.col("n_entity")), F.lit(0.0))
    # One row of totals meets the others.
    shares = beside.join(entities, "entity").join(seen, "term").join(F.broadcast(rows)).groupBy("term").agg(F.max(share).alias("share"))
    kind = F.when(F.col("share") >= remove, "removed").otherwise("generalised")
    return shares.where(F.col("share") >= generalise).select("term", kind.alias("kind"))


def places_of(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """Spans of revealing terms (``told``) by ``text_key``."""
    members = key_filter(revealing, "term")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                found = terms(texts)
                _, bounds = text_bytes(texts)
                here = np.flatnonzero(may_hold(members.value, found.hashes))
                owner = found.owner()[here]
                start, end = np.zeros(len(here), np.int32), np.zeros(len(here), np.int32)
                rows, first = np.unique(owner, return_index=True)
                for row, own in zip(rows.tolist(), np.split(np.arange(len(here)), first[1:]), strict=len(rows) > 0):
                    data, done, size = texts[row].as_py().encode(), 0, 0
                    for k, a, b in zip(own, found.begin[here[own]] - bounds[row], found.end[here[own]] - bounds[row], strict=True):
                        start[k] = size + len(data[done:a].decode())
                        end[k] = size = start[k] + len(data[a:b].decode())
                        done = b
                yield pa.record_batch(
                    {
                        "text_key": part.column("text_key").take(pa.array(owner)),
                        "term": found.hashes[here].view(np.int64),
                        "start": start,
                        "end": end,
                    }
                )

    hits = docs.select("text", "text_key").mapInArrow(locate, "text_key long, term long, start int, end int").distinct()
    return hits.join(revealing, "term").groupBy("text_key").agg(F.collect_list(F.struct("start", "end", "kind")).alias("told"))


@F.arrow_udf(StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with personal data named by its kind, generalised words cut to their
    first letter, and removed words gone."""
    results = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        kept, done = [], 0
        for span in own or ():
            if span["start"] >= done:
                kept.append(text[done : span["start"]])
                done = span["end"]
                first = text[span["start"]]
                kept.append({"removed": "", "generalised": f"{first}."}.get(span["kind"], f"[{span['kind']}]"))
        results.append(None if text is None else "".join([*kept, text[done:]]))
    return pa.array(results, pa.string())


def sanitised(
    docs: DataFrame, reach: int = 8, least_texts: int = 5, generalise: float = 0.8, remove: float = 0.95
) -> DataFrame:
    """``docs`` with ``spans`` of what must not be published and ``clean_text`` without it.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``:
    ``email``, ``ip``, ``card``, ``phone``, and for revealing words ``generalised`` or
    ``removed``.  They are in the order of their starts; those of different
    kinds of personal data can overlap, and then the first is masked whole.

    A word reveals an entity if it stands at most ``reach`` words from it in
    ``least_texts`` different texts and gives away the share ``generalise`` or
    ``remove`` of its information.  A null text has no spans and stays null.
    Repeated rows are kept and count as often as they occur, but only different
    texts make a word revealing.  Columns named ``spans`` or ``clean_text`` are
    replaced, others pass unchanged.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).where("text is not null")
    revealing = saved(revealing_terms(texts, reach, least_texts, generalise, remove), "revealing-terms")
    told = saved(places_of(texts, revealing), "revealing-places").alias("told")
    kept = [c for c in docs.columns if c not in ("spans", "clean_text")]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], personal_data("text").alias("spans")).alias("docs")
    apart = F.filter(
        F.coalesce("told.told", F.array()),
        lambda t: ~F.exists("docs.spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    order = F.array(*[F.lit(kind) for kind in KINDS])
    keyed = F.transform(
        F.concat("docs.spans", apart),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    whole = found.join(told, F.xxhash64("docs.text") == F.col("told.text_key"), "left")
    whole = whole.select(*[F.col(f"docs.`{c}`") for c in kept], spans.alias("spans"))
    return whole.withColumn("clean_text", masked("text", "spans"))
