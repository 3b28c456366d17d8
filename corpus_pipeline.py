"""Turn raw documents into shards for training: one stage after another, each written as Parquet.

The stages keep documents in a known language, one of each group of similar
documents, those free of benchmark passages and a sample with a wanted mix of
sources; the last one deals the rest into shards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, language_id, mixing, ngram_join, sharding
from ridelake.llm.queries import SOURCE_SHARES
from ridelake.operators.relational import checked_broadcast, checkpoint_dir, reliable_checkpoint


USED = ("doc_id", "text", "lang", "source")
# Bytes of documents that a Python worker gets at once, unless the session says otherwise.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keeps_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Carry all columns of the documents through a stage, whatever names the stage uses itself.

    Also bounds the batches that Python workers get: ten thousand long documents do not fit a worker.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        if _BATCH_SETTING not in spark.conf.getAll:
            spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
        names = {c: c if c in USED else f"carried_{i}" for i, c in enumerate(docs.columns)}
        kept = stage(spark, docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]), root)
        return kept.select(*[F.col(name).alias(c) for c, name in names.items()])

    return run


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the labelled ones.

    Without a single labelled document, no language is known that a text could be far from, and all stay.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    return language_id.identify_languages(docs, model).where("lang_accepted").select(*docs.columns)


@keeps_columns
def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of each repeated row."""
    groups = ngram_join.similar_groups(docs).groupBy(F.col("doc_id").alias("gone_id")).agg(F.bool_or(F.expr("component_id <=> doc_id")).alias("stays"))
    gone = checked_broadcast(reliable_checkpoint(groups.where("not stays").select("gone_id")))
    docs = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left_anti")
    # Rows repeat rarely, so only those that do are brought together.
    repeated = docs.groupBy(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = checked_broadcast(reliable_checkpoint(repeated))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    return docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


@keeps_columns
def free_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    marked = decontaminate.mark_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.where(~decontaminate.is_contaminated()).select(*docs.columns)


@keeps_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample and repeat documents so that the sources get their target shares of the tokens."""
    mixture = mixing.fit_mixture(docs, docs, SOURCE_SHARES, domain_col="source", known_col="source")
    mixed = mixing.mix_documents(docs, mixture, known_col="source").where("sampled")
    return mixed.select(*docs.columns, F.explode(F.expr("sequence(1, copies)")).alias("copy")).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each document: shard and slot."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_similar),
    ("benchmark", free_of_benchmark),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents`` and return the last one's rows; each stage's rows stay in the checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
