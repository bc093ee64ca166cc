"""Web archives, main text and near-duplicate vectors on small made-up rows."""

import hashlib
import time
import zlib

import numpy as np
import pytest

from postpulse.llm import main_text, vector_links, warc
from postpulse.llm.page_tree import page_tree


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages with equal and small payloads and odd ids."""
    long = "<p>é text</p>" * 20
    rows = [(3, "http://a/\r\nx: y", long), (1, "http://b/", long), (9, None, long), (1, "http://b/", long), (None, "u", long)]
    rows += [(4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 30)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as payload")


def test_archives_round_trip(spark, pages, scratch):
    warc.write_pages(pages, f"{scratch}/pages")
    found = warc.read_archives(spark, f"{scratch}/pages")
    assert found.where("gap is not null").count() == 0
    records = found.select("record.*", warc.page_of("record.record_id").alias("page"), warc.page_of("record.refers_to").alias("first"))
    got = [(str(r.page), r.payload_digest, r.record_type, r.first) for r in records.collect()]
    want = []
    for row in pages.collect():
        payload = (row.html or "").encode()
        again = len(payload) >= 100 and row.page_id not in (1, 8)
        want.append((str(row.page_id), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 1 if again else None))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.payload_bytes for r in records.where("page in (3, 9)").collect()} == {280}


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_goes_on_after_damage(packed):
    payloads = [b"one", b"two" * 99, b"three", b"four"]
    records = [warc.response_or_revisit(k, "u", b, hashlib.sha256(b).hexdigest(), None) for k, b in enumerate(payloads)]
    records = [warc.gzip_member(r) if packed else r for r in records]
    assert not packed or zlib.decompressobj(31).decompress(records[0]).startswith(b"WARC/1.1")
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 0x55
    whole = records[0] + bytes(broken) + records[2] + records[3][:-9]
    found = list(warc.salvage(whole))
    kept = [r.payload for r in found if isinstance(r, warc.Record)]
    gaps = [g[:2] for g in found if not isinstance(g, warc.Record)]
    ends = np.cumsum([len(records[0]), len(broken), len(records[2])]).tolist()
    assert kept == [b"one", b"three"]
    assert gaps == [(ends[0], ends[1]), (ends[2], len(whole))]
    assert list(warc.salvage(b"")) == []


PAGE = """<html><head><title>No</title></head><body class="home sidebar-right"><div id="cookie-banner"><p>We use cookies to make
this site better for you. Please accept them all.</p></div><div class="site-header"><a href=/>Home</a> <a href=/b>Blog</a></div>
<div class="wrap"><div class="entry-content"><h1>On &lt;rivers&gt;</h1><p>Rivers run <b>to</b> the sea,
  and the sea is not full.<p>They return again; so it has been said, many times over, by many.<script>"</p>"</script>
<div class="ad-slot">Buy boats now, cheap boats for all rivers!</div><ul><li>one river<li>two rivers</ul></div>
<div id="comments"><h3>2 comments</h3><div class="comment-body"><p>I liked this article a lot, it made me think of my own river,
which is long.</p></div></div></div><div class="sidebar"><h4>Popular</h4><p>Ten boats that you should know about before the summer
ends, says our expert.</p></div><form>Name <input></form><div class="footer">(c) 2020</div></body></html>"""


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>So <math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a = b</annotation></math> holds</p>", ["So a=b holds"]),
        ("<p class=it's>one</p><p title='a>b'>it's two</p>", ["one", "it's two"]),
        ('<p>one</p><p title="never closed>two</p>', ["one"]),
        ("<p>one</p></section></p>two<p", ["one", "two"]),
    ],
)
def test_formulas_and_unfinished_tags(page, texts):
    assert [t for t in page_tree(page).texts if t] == texts


@pytest.mark.parametrize("piece", ["<p", '<div class="a ', "<a href=x ", "<script></script", "<div id='", "</", "<!-", "<div></p>"])
def test_broken_pages_take_linear_time(piece):
    """A megabyte of made-up broken markup; with repeated scans to its end it would take hours."""
    began = time.monotonic()
    page_tree(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - began < 30


def test_main_text(spark):
    rows = [(PAGE, 1), (None, 2), ("", 3), ("<nav><a href='/'>Home</a></nav>", 4)]
    found = main_text.with_main_text(spark.createDataFrame(rows, "html string, text int")).select("text").collect()
    assert found[0].text == (
        "On <rivers>\nRivers run to the sea, and the sea is not full.\n"
        "They return again; so it has been said, many times over, by many.\none river\ntwo rivers"
    )
    assert [r.text for r in found[1:]] == ["", "", ""]


def test_main_text_of_pages_not_learnt_from(spark):
    trees = main_text.learn_blocks(spark)
    right = total = kept = 0
    for seed in range(10**6, 10**6 + 100):
        tree = page_tree(main_text.PageWriter(seed).page())
        found = main_text.kept_texts(tree, main_text.scores(trees, tree.features))
        right += sum(len(t) for t in found if main_text.ASIDE not in t)
        kept += sum(map(len, found))
        total += sum(len(t) for t in tree.texts if t and main_text.ASIDE not in t)
    assert right > 0.97 * total and right > 0.97 * kept


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1500, 32))
    close = base[:300] + draw.normal(size=(300, 32)) * 0.25
    vectors = np.concatenate([base, close, np.repeat(base[:1], 50, 0), base[1:2] * 7])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {r.vec_id: r for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links = linked.sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.array([label[row].min() for row in linked])
    same = np.array([found[i].component_id for i in range(len(vectors))]) == label
    assert same.mean() > 0.98
    last = [found[len(vectors) + k] for k in range(len(odd))]
    assert [r.n_links for r in last] == [0, 0, 0, 0, 0, 0, 1, 1] and [r.kept for r in last] == [True] * 7 + [False]


def test_vector_links_are_found_across_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LIST_SIZE", 12)
    draw = np.random.default_rng(8)
    first, step = draw.normal(size=(2, 3000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    step -= (step * first).sum(1, keepdims=True) * first
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    second = 0.901 * first + np.sqrt(1 - 0.901**2) * step
    rows = [(i, v) for i, v in enumerate(np.concatenate([first, second]).tolist())]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1").count() >= 0.999 * len(rows)


def test_vectors_are_sent_once_a_part_however_many_lists_they_search(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LIST_SIZE", 12)
    laid_out = []
    lay_out = vector_links.pair_blocks
    monkeypatch.setattr(vector_links, "pair_blocks", lambda *args: laid_out.append(lay_out(*args)) or laid_out[-1])
    vectors = np.random.default_rng(9).normal(size=(1000, 16)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    vector_links.near_duplicate_vectors(rows)
    assert laid_out[0].count() <= 10 * len(vectors)


def test_no_pages_or_vectors(spark, scratch):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []
    assert vector_links.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
