"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import (
    alignment,
    byte_bpe,
    embeddings,
    language,
    licenses,
    minhash,
    mixing,
    passages,
    prefix_trie,
    simhash,
    token_files,
    toxicity,
    unigram,
)
from tavola.llm.storage import new_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, base, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's BPE ids and of the bytes decoded from them."""
    coded = byte_bpe.encode(_table(spark, base, "documents"), byte_bpe.read_ranks(), decoded=True)
    return coded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from token files."""
    path = new_folder(spark, "token-files")
    token_files.write(_table(spark, base, "documents"), path, token_files.read_tokenizer(), end_id=2)
    return token_files.read(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _fold(parts: int):
    """A document's fold, by the checksum of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; the other fifth is held out to measure the scores."""
    return labels.where(_fold(5) != 0)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document under a lexicon learned from four fifths of the labels."""
    docs = _table(spark, base, "documents")
    lexicon = toxicity.train(docs, toxicity_training_labels(_table(spark, base, "labels")))
    return toxicity.score(docs.select("doc_id", "text"), lexicon, score_col="score").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document under a model learned from three of four folds."""
    docs = _table(spark, base, "documents")
    found = language.identify(docs, language.train(docs.where(_fold(4) != 2)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """MinHash fingerprints of each document and of an edited version of it."""
    return minhash.edit_response(_table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


#: Target shares of the corpus by domain.
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "forum": 0.2}


def domain() -> Column:
    """A source's domain: sources are numbered, and every fifth is a forum, as many are reference works."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int") % 5
    return F.when(number == 4, "forum").when(number == 3, "reference").when(F.col("source").isNotNull(), "web")


def mixture_levels() -> dict[str, Column]:
    return {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}


def mixture_plan(spark: SparkSession, base: str) -> DataFrame:
    """How often each document goes into a corpus of the same size with target weights."""
    docs = _table(spark, base, "documents")
    counted = mixing.add_copies(docs, mixture_levels(), {"domain": DOMAIN_WEIGHTS})
    return counted.select(
        "doc_id", domain().alias("domain"), "lang", "source",
        mixing.estimated_tokens(F.col("text")).alias("n_tokens"), "copies",
    )


def unigram_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of tokens under a unigram vocabulary."""
    return unigram.count_tokens(_table(spark, base, "documents"), unigram.read_vocabulary()).withColumnRenamed(
        "id", "doc_id"
    )


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's near-duplicate links and group; the smallest id of a group is kept."""
    found = embeddings.near_duplicates(_table(spark, base, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that stand in several documents, with the occurrence that is kept."""
    return passages.repeated_passages(_table(spark, base, "documents")).withColumnsRenamed(
        {"id": "doc_id", "kept_id": "kept_doc_id"}
    )


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licenses that each document names in so many words, or states in a customary notice."""
    phrases = F.filter("notices", lambda notice: notice["phrase"])
    places = F.transform(phrases, lambda notice: notice["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")

    return licenses.find_notices(_table(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda notice: notice["share"])), F.lit(0.0)).alias("score"),
    )


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary fit together in each document."""
    found = alignment.align(_table(spark, base, "documents"), alignment.read_vocabularies())
    return found.withColumnRenamed("id", "doc_id")
