"""Runnable training-data jobs: each takes a session and a folder of tables and returns a report per row."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, html_text, language_id, line_dedup, ngram_join, phrases, quality, sharding, spelling, toxicity, vector_groups, warc
from ridelake.operators.relational import checkpoint_dir, checked_broadcast

# Wanted shares of tokens; sources without one split the rest in proportion to their size.
SOURCE_SHARES = {"src0": 0.1}


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id: never learned from, so they can test a model."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of a label with a cosine of 0.98 or more."""
    return vector_groups.link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out())
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = quality.fit_quality(docs.where("not held_out").join(checked_broadcast(labels), "doc_id"))
    # The text leaves the result after scoring.
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the checkpoint folder and report what the archives hold."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid4()}"
    pages = spark.read.parquet(f"{root}/pages.parquet")
    warc.write_archives(pages, path)
    kind = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere, exactly or nearly."""
    return line_dedup.drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, in stretches of 13 words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = decontaminate.mark_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(items.cast("binary"), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.similar_groups(spark.read.parquet(f"{root}/documents.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out())
    model = language_id.fit_languages(docs.where("not held_out").select("text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out())
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where("not held_out").join(checked_broadcast(labels), "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The accepted form of every frequent word, with a misspelling planted in one of 199 words of each document."""
    return spelling.spelling_variants(spelling.word_counts(spark.read.parquet(f"{root}/documents.parquet"), slip_every=199))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(spark.read.parquet(f"{root}/documents.parquet"))
