"""Operators on documents, against brute force on small made-up rows."""

import os
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from postpulse.llm import (
    decontaminate,
    language_id,
    licences,
    line_templates,
    packing,
    simhash_dedup,
    substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, component_id string"


def words(seed, count):
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abcdefgh"), draw.integers(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, odd ids and texts, and a column whose name clashes."""
    base = words(1, 400)
    shared = " ".join(base[100:160])
    texts = [
        " ".join(base),
        " ".join(base),
        " ".join([*base[:399], "zz"]),
        f"own words {shared} and more of them",
        f"{shared}\n other\x0bend {shared}",
        "a b",
        "",
        None,
        " \n\t",
        " ".join(words(2, 3000)),
        "Ünï cödé 😀 " * 30,
    ]
    rows = [(i, t, "en", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, shared, None, None)], SCHEMA)


def simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs):
    rows = [(r.doc_id, simhash(r.text)) for r in docs.collect()]
    root = {fp: fp for _, fp in rows}
    for _ in rows:
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    lowest = {r: min(i for i, fp in rows if i is not None and root[fp] == r) for r in set(root.values())}
    found = simhash_dedup.near_duplicates(docs, 3, 3).collect()
    assert sorted((str(r.doc_id), r.fp % 2**64, r.component_id) for r in found) == sorted(
        (str(i), fp, lowest[root[fp]]) for i, fp in rows
    )


def test_masks_cover_every_small_difference():
    draw = np.random.default_rng(5)
    for _ in range(300):
        bits = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
        assert any(mask & bits == 0 for mask in simhash_dedup.cover_masks(3))


def test_repeated_passages_match_brute_force(docs):
    rows = docs.where("doc_id is not null").distinct().collect()
    tokens = {r.doc_id: (r.text or "").encode().split() for r in rows}
    windows = {i: [tuple(t[k : k + 13]) for k in range(len(t) - 12)] for i, t in tokens.items()}
    first = {}
    for i in sorted(windows):
        for w in windows[i]:
            first.setdefault(w, i)
    for row in substring_dedup.drop_repeated_passages(docs, 13).collect():
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        own = tokens[row.doc_id]
        gone = {k + j for k, w in enumerate(windows[row.doc_id]) if first[w] < row.doc_id for j in range(13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert sum(r.length for r in row.repeats) == len(gone)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs.where("doc_id is not null").distinct(), path, 64).collect()
    for row in docs.where("doc_id is not null").distinct().collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert all(a.start + a.length == b.start for a, b in pairwise(own)) and own[0].doc_tokens == len(ids)
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(places))
    assert all(p.offset + p.length <= 64 for p in pieces)


def test_longest_phrases_match_brute_force():
    learnt, text = "abracadabra abrasive cadre", "abra cadre zebra dabs"
    symbols = np.zeros(0x110000, np.uint8)
    for i, letter in enumerate(sorted(set(learnt)), 3):
        symbols[ord(letter)] = i
    symbols[[ord(c) for c in "zebr"]] = np.maximum(symbols[[ord(c) for c in "zebr"]], 2)
    code = symbols[language_id.code_points(learnt)].tobytes()
    model = language_id.LanguageModel(
        ["x"], symbols, 64, [language_id.phrase_table(language_id.suffix_automaton(code), 64)], [len(code)]
    )
    rest, phrases = symbols[language_id.code_points(text)].tobytes(), 0
    while rest:
        size = max([k for k in range(1, len(rest) + 1) if rest[:k] in code], default=1)
        rest, phrases = rest[size:], phrases + 1
    counts, letters = language_id.phrase_counts(model, [text, ""])
    assert abs(counts[0, 0] - phrases) <= 1 and counts[1, 0] == 0 and letters[1] == 0


def test_languages_of_held_out_documents(spark):
    letters = {"xx": "abcdei", "yy": "noprst"}
    draw = np.random.default_rng(3)
    text = lambda lang, n: " ".join("".join(draw.choice(list(letters[lang]), 5)) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(text("xx", 5), "xx"), (text("yy", 900), "yy"), (None, "und"), ("", "und"), ("12 — !", "und")]
    asked = spark.createDataFrame(asked, "text string, want string")
    for row in asked.select("want", language_id.language_of(model, "text", spark).alias("got")).collect():
        assert row.got.lang == row.want and 0 <= row.got.score <= 1


def test_benchmark_items_with_edits_are_found(spark):
    items = [" ".join(words(100 + k, 15 + 3 * k)) for k in range(12)]
    around = words(7, 300)
    rows = []
    for k, item in enumerate(items):
        own = item.split()
        own[len(own) // 2] = "changed"
        del own[3]
        rows.append((k, " ".join([*around[: 40 + k], *own, *around[60:90]]).upper()))
        rows.append((100 + k, f"{item[: len(item) // 3]} {' '.join(around[k:])}"))
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (None, items[0])], "doc_id long, text string")
    bench = [*enumerate(items), (90, None), (91, "too short"), (None, " ".join(around[:20]))]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert found == {(k, k): 2 for k in range(12)} | {(None, 0): 0}
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()}
    assert kept == {100 + k for k in range(12)} | {500, 501}


def test_benchmark_items_of_every_length_are_found(spark):
    """Made-up items with as many words replaced as allowed, 200 of each length."""
    draw = np.random.default_rng(12)
    some = lambda n: [f"w{k}" for k in draw.integers(10**12, size=n)]
    bench, docs, sizes = [], [], [1, 3, 6, 7, 9, 10, 14, 15, 16, 31, 32, 63, 64, 127]
    for size in sizes:
        for _ in range(200):
            item = some(size)
            own = item.copy()
            for k in draw.choice(size, size // 5 if size > 6 else 0, replace=False):
                own[k] = "changed"
            docs.append((len(bench), " ".join([*some(draw.integers(20, 24)), *own, *some(20)])))
            bench.append((len(bench), " ".join(item)))
    docs.append((-1, " ".join([*bench[400][1].split()[:5], "changed"])))
    docs, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    found = [r.doc_id for r in decontaminate.benchmark_matches(docs, bench).where("doc_id = item_id").collect()]
    shares = dict(zip(sizes, np.bincount(np.array(found) // 200, minlength=len(sizes)) / 200, strict=True))
    assert min(shares.values()) >= 0.98 and all(shares[n] == 1 for n in sizes if n < 15), shares
    assert decontaminate.benchmark_matches(docs, bench).where("doc_id < 0").count() == 0


def test_edit_distance_matches_brute_force():
    draw = np.random.default_rng(9)
    for _ in range(60):
        item, text = draw.integers(0, 4, draw.integers(1, 9)), draw.integers(0, 4, draw.integers(0, 15))
        row = np.zeros(len(text) + 1, int)
        for i, word in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
            row = np.array(new)
        assert decontaminate.fewest_edits(item.tolist(), text.tolist()) == row.min()


def test_recurring_lines_go_but_for_the_first(spark):
    rows = [(i, f"own line {'abcdefgh'[i]}\nPage {i} of 90\n\nsame") for i in range(8)]
    docs = spark.createDataFrame([*rows, (8, None), (9, ""), (None, "same")], "doc_id long, text string").selectExpr("*", "1 as n_dropped")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs, 5).collect()}
    assert found[0] == (rows[0][1], 0) and found[8] == (None, 0) and found[9] == ("", 0) and found[None] == ("", 1)
    assert all(found[i] == (f"own line {'abcdefgh'[i]}\n", 2) for i in range(1, 8))


def test_unlike_lines_of_figures_stay(spark):
    """Made-up lines that differ in all or most of their words."""
    row = lambda i: f"{i},a{i},b\nhttp://a/{i}\n{i} {i + 1} | {i * 7}\nOslo {i} {i + 2} {i * 3}\n" + " ".join(f"x{i + k} y{i * k} to" for k in range(8))
    docs = [(i, f"{row(i)}\n2020-01-01\nPage {i} of 90") for i in range(9)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string"), 5)
    assert {r.doc_id: r.text for r in found.collect()} == {0: docs[0][1]} | {i: row(i) for i in range(1, 9)}


def test_one_of_each_group_also_without_ids(spark):
    import corpus_pipeline

    one, two, three = (" ".join(words(k, 300)) for k in (21, 22, 23))
    rows = [(None, one), (None, one), (None, one.upper()), (None, two), (7, two), (8, two), (None, three), (9, "own text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(None, one), (7, two), (None, three), (9, "own text")], key=str)


def test_licences(spark):
    mit = licences.TEXTS["MIT"].replace("\n", "\n * ")
    texts = [
        (f"/* MIT License\n\nCopyright (c) 2020 Someone{mit}*/", ["MIT"]),
        ("no full stop\nReleased under the MIT Licence.\nmore", ["MIT"]),
        ("Words. This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "GPL-3.0"]),
        (licences.TEXTS["BSD-3-Clause"], ["BSD-3-Clause"]),
        (licences.TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
        (" ".join(licences.TEXTS["BSD-2-Clause"].split("\n")[::-1]), []),
        ("The licence was granted under the old law. Copyright matters.", []),
        ("", []),
        (None, []),
    ]
    rows = spark.createDataFrame(texts, "text string, want array<string>")
    for row in licences.with_licences(rows).collect():
        assert row.licences == row.want, row.text


def test_known_sentences_pass_the_first_filter():
    import re

    texts = [s for text in licences.TEXTS.values() for s in re.split(licences.SENTENCE_END, text) if s.strip()]
    assert all(re.search(licences.SIGNAL, s) for s in texts)


@pytest.mark.parametrize(
    "apply",
    [
        lambda d, b: simhash_dedup.near_duplicates(d),
        lambda d, b: substring_dedup.drop_repeated_passages(d),
        lambda d, b: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        lambda d, b: line_templates.drop_recurring_lines(d),
        lambda d, b: decontaminate.benchmark_matches(d, b),
        lambda d, b: licences.with_licences(d),
        lambda d, b: d.select(language_id.language_of(language_id.learn_languages(d), "text", d.sparkSession)),
    ],
)
def test_no_documents(spark, apply):
    none = spark.createDataFrame([], SCHEMA)
    assert apply(none, spark.createDataFrame([], "item_id long, text string")).collect() == []


