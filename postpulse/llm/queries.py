"""The operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``benchmark`` as Parquet, and reads its tables
whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    collocations,
    decontaminate,
    language_id,
    licences,
    line_templates,
    main_text,
    packing,
    sanitise,
    simhash_dedup,
    substring_dedup,
    token_alignment,
    vector_links,
    warc,
)
from postpulse.llm.storage import limit_batches
from postpulse.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file())
    return with_ids_checksum(pieces)


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their token ids in place of the ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    cut = substring_dedup.drop_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of the documents, which language models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def learnt_languages(documents: DataFrame) -> language_id.LanguageModel:
    limit_batches(documents.sparkSession)
    return language_id.learn_languages(documents.where(~held_out("doc_id")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from those that are not held out."""
    documents = table(spark, tables_dir, "documents")
    found = language_id.language_of(learnt_languages(documents), "text", spark)
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their distance in words."""
    return decontaminate.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_dropped")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages as their web archives give them back, equal payloads stored once."""
    path = run_dir(spark, "pages-warc")
    warc.write_pages(table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path).where("record is not null").select("record.*")
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def documents_with_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.with_licences(table(spark, tables_dir, "documents")).select("doc_id", "licences")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near-duplicates: how many, their group, and whether it stays."""
    return vector_links.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), least_cosine=0.9)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = main_text.with_main_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    documents = table(spark, tables_dir, "documents")
    aligned = token_alignment.aligned_texts(documents, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the words that give it away."""
    found = sanitise.sanitised(table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["kind"].isin("generalised", "removed"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    count = lambda kind: F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == kind, k)))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
