"""Turns a table of documents into token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; all but the last return the same columns. Between stages
the documents are written as Parquet and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import byte_bpe, mixing, passages, simhash, toxicity
from tavola.llm.queries import DOMAIN_WEIGHTS, mixture_levels, toxicity_training_labels
from tavola.llm.storage import new_folder
from tavola.llm.workers import small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a lexicon learned from the labels rejects."""
    small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, toxicity_training_labels(labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    small_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds out of the texts."""
    small_batches(spark)
    return passages.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes, repeats or leaves documents so that the domains reach their target weights."""
    return mixing.mix(docs, mixture_levels(), {"domain": DOMAIN_WEIGHTS})


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    small_batches(spark)
    coded = byte_bpe.encode(docs, byte_bpe.read_ranks(), decoded=True)
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
