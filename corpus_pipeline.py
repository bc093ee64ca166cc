"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame; ``run`` writes each result to
the shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import decontaminate, language_id, line_templates, packing, queries, simhash_dedup
from postpulse.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Those whose text is null or has no letter go.  Repeated rows, null ids and
    all columns stay as they are.
    """
    found = language_id.language_of(queries.learnt_languages(docs), "text", spark)
    return docs.where(found["lang"] != language_id.UNKNOWN)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur; those with nothing else go.

    ``n_chars`` is counted anew, other columns stay as they are.  Null texts,
    repeated rows and null ids stay.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    # In one column, so that none of them can clash with ``n_dropped``.
    whole = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    cut = line_templates.drop_recurring_lines(whole)
    empty = (F.col("n_dropped") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    now = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.where(~F.coalesce(empty, F.lit(False))).select(
        *[now.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns]
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Rows that repeat an id are one document and stay together.  Of a group
    without any id one row stays.  Texts that are null or have no words are
    near-duplicates of each other.  All columns stay as they are.
    """
    groups = saved(simhash_dedup.near_duplicates(docs, shingle_words=3, max_bits=3), "groups")
    kept = saved(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept-ids")
    nameless = groups.where("component_id is null and fp = lowest_fp").select("fp").distinct()
    # The whole row in one column, so that none of its own can clash with ``fp``.
    unnamed = docs.where("doc_id is null").select(F.struct("*").alias("row"), simhash_dedup.fingerprint("text", shingle_words=3).alias("fp"))
    unnamed = unnamed.join(nameless, "fp", "left_semi").dropDuplicates(["fp"]).select("row.*")
    return docs.join(kept, "doc_id", "left_semi").select(unnamed.columns).union(unnamed)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs.

    A null text holds none.  Repeated rows, null ids and all columns stay.
    """
    return decontaminate.drop_contaminated(docs, queries.table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 1,024 tokens.

    A null text is packed as an empty one, repeated rows each time, and null
    ids stay; columns besides ``doc_id`` and ``text`` are not read.
    """
    return queries.with_ids_checksum(packing.pack(docs, queries.tokenizer_file(), keep_words=False))


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
