"""Stages of the corpus pipeline on odd made-up rows: nulls, repeats and clashing names."""

import numpy as np
import pytest

import corpus_pipeline

CLASHING = "fp string, n_dropped string, lowest_fp string, component_id string, template string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up documents and one benchmark item."""
    draw = np.random.default_rng(3)
    text = lambda n: " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))
    item, line = text(30), "Read more of this and other stories here"
    texts = [text(80) for _ in range(12)]
    rows = [(i, f"{t}\n{line}", "en") for i, t in enumerate(texts)]
    rows += [(20, rows[3][1], "en"), (21, f"{text(20)} {item} {text(20)}", "en"), (22, None, "en"), (23, "", None), (24, "12 34", "en")]
    rows += [(None, texts[5], "en"), (None, n := text(50), "en"), (None, n, "en"), rows[0]]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, lang, "src", 1, "x", "x", "x", "x", "x") for i, t, lang in rows]
    spark.createDataFrame(docs, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = corpus_pipeline.saved(stage(spark, docs, tables), f"test-{name}")
        assert docs.columns == columns
        assert docs.where("fp = 'x' and n_dropped = 'x' and component_id = 'x'").count() == docs.count()
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    known = [0, 0, *range(1, 12)]
    order = lambda ids: sorted(ids, key=str)
    assert kept["language"] == order([*known, 20, 21, None, None, None])
    assert kept["lines"] == kept["language"]
    # The copy of document 3 and the nameless copies go; repeated rows of one id stay together.
    assert kept["near_duplicates"] == order([*known, 21, None])
    assert kept["decontamination"] == order([*known, None])
    assert docs.where("text like '%Read more%'").select("doc_id").distinct().count() == 1


def test_run_packs_what_the_stages_keep(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in pieces} == {*range(12), None}
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
