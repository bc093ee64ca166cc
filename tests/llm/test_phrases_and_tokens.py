"""Phrases and aligned tokens, against brute force on small made-up rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postpulse.llm import collocations, token_alignment

SCHEMA = "doc_id long, text string, lang string, phrase string, links string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, odd characters and columns whose names clash."""
    draw = np.random.default_rng(4)
    names = ["New", "York", "city", "über", "a", "b", "42", "the"]
    texts = [" ".join(draw.choice(names, 60)).replace("b", "b,").replace("42 a", "42\na") for _ in range(30)]
    texts += [texts[0], "new york city hall " * 12, "", None, " \t ,;", "the " * 3000, "x" * 50_000, "é😀 漢字 a▁b", " a  b\r\n", "<s> <|endoftext|> <0x0A>"]
    rows = [(i, t, ["en", "de", None, "und"][i % 4], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[1], "en", None, None)], SCHEMA)


def collocations_by_hand(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        lang, text = row.lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + longest, len(words)) + 1))
    for lang, count in counts.items():
        chosen = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in chosen.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], a)
        kept = []
        for p, a in chosen.items():
            if p not in inner or 100 * inner[p] < covered * a:
                cuts = [(2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("longest", "least", "top"), [(4, 5, 2000), (4, 3, 7), (3, 30, 2000)])
def test_collocations_match_brute_force(docs, longest, least, top):
    found = collocations.collocations(docs, longest, least, 80, top)
    expected = sorted(collocations_by_hand(docs.collect(), longest, least, 80, top))
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_scores_of_huge_counts_are_exact(spark):
    huge = 9 * 10**18
    phrases = spark.createDataFrame([([1], huge), ([2], huge), ([1, 2], huge - 1)], "phrase array<long>, a long")
    assert [r.score for r in collocations.scored(phrases).collect()] == [2_000_000 * (huge - 1) // (2 * huge)]


def test_no_documents_give_no_phrases(docs):
    assert collocations.collocations(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_by_hand(pair, text):
    """Groups and links of a text that is tokenised as a whole."""
    if not text:
        return [], []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    a_bytes, b_bytes = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == f" {text}".encode() == b"".join(b_bytes):
        return [], []
    ends = {len(b"".join(a_bytes[: i + 1])): i + 1 for i in range(len(a))} if len(a) < 1000 else None
    if ends is None:
        ends, total = {}, 0
        for i, token in enumerate(a_bytes):
            total += len(token)
            ends[total] = i + 1
    groups, links, total, a_from, b_from = [], [], 0, 0, 0
    for j, token in enumerate(b_bytes):
        total += len(token)
        if total in ends:
            own = a[a_from : ends[total]], b[b_from : j + 1]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            a_from, b_from = ends[total], j + 1
    return groups, links


def test_aligned_tokens_match_brute_force(docs, files):
    pair = token_alignment.TokenPair(*(open(f, "rb").read() for f in files))
    rows = [(r.doc_id, *groups_by_hand(pair, r.text)) for r in docs.collect()]
    counts = Counter(link for _, _, links in rows for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [
        (str(i), ";".join(g), len(g), len(x), sum(counts[k] == best[k[1]] for k in x), sum(counts[k] for k in x))
        for i, g, x in rows
    ]
    found = token_alignment.with_link_counts(token_alignment.aligned_texts(docs, *files)).collect()
    assert sorted((str(r.doc_id), r.groups, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in found) == sorted(expected)
    for row in found:
        ids = [g.split("|") for g in row.groups.split(";")] if row.groups else []
        assert row.n_a == sum(a.count(",") + 1 for a, _ in ids) and row.n_b == sum(b.count(",") + 1 for _, b in ids)


def test_characters_split_among_tokens_are_cut_by_bytes(files):
    pair = token_alignment.TokenPair(*(open(f, "rb").read() for f in files))
    for text in ("漢字", "​", "a\tb", "x\n y", "\x85.", "🤖 é"):
        groups, _ = groups_by_hand(pair, text)
        assert pair.align([text])[0][0].decode() == "".join(f"{g};" for g in groups)
