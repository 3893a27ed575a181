"""Language identification by words first, then by ever shorter letter groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.storage import durable
from tavola.llm.workers import once

UNKNOWN = "und"
LONGEST_GROUP = 4
SMOOTHING = 0.5
#: Words with a remembered score in each worker; beyond it the memory starts anew.
CAPACITY = 1 << 19
WORDS = regex.compile(r"\p{L}+")


def groups(word: str, size: int) -> list[str]:
    """Letter groups of a word, with its ends marked for groups of two and more."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[at : at + size] for at in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language, one column each.

    ``words`` and ``letter_groups`` name the rows of the two tables.
    """

    languages: list[str]
    words: dict[str, int]
    word_table: np.ndarray
    letter_groups: dict[str, int]
    group_table: np.ndarray

    def score(self, word: str) -> np.ndarray:
        """A known word's log frequencies; else the mean of its known letter groups.

        Only groups of the greatest length that has a known one count.
        """
        row = self.words.get(word)
        if row is not None:
            return self.word_table[row]
        find = self.letter_groups.get
        for size in range(LONGEST_GROUP, 0, -1):
            rows = [row for row in map(find, groups(word, size)) if row is not None]
            if rows:
                return self.group_table[rows].sum(axis=0) / len(rows)
        return np.zeros(len(self.languages))


class Identifier(dict):
    """Applies a model to texts; remembers the row in ``scores`` of each word it meets."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.scores = np.zeros((1 << 16, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.score(word)
        return row

    def identify(self, text: str | None) -> tuple[str, float]:
        words = WORDS.findall(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > CAPACITY:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: DataFrame, languages: list[str], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Rows and smoothed log frequencies of keys that occur ``least`` times or more in all.

    ``counts`` has ``n`` for each ``lang`` and ``key``; rarer keys stay on the cluster.
    """
    sums = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    by_key = counts.groupBy("key").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    )
    keys = {row["key"]: row["by_lang"] for row in by_key.where(F.col("total") >= least).collect()}
    table = np.array([[n.get(lang, 0) + SMOOTHING for lang in languages] for n in keys.values()]).reshape(-1, len(languages))
    smoothed = SMOOTHING * counts.select("key").distinct().count()
    return {key: row for row, key in enumerate(keys)}, np.log(table / [sums.get(lang, 0) + smoothed for lang in languages])


def _letter_groups(word: Column) -> Column:
    """All that :func:`groups` gives for a word, for every size."""

    def of_size(size: int) -> Column:
        marked = F.concat(F.lit("<"), word, F.lit(">")) if size > 1 else word
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda at: F.substring(marked, at, F.lit(size))), lambda g: F.length(g) == size)

    return F.concat(*map(of_size, range(1, LONGEST_GROUP + 1)))


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    documents_per_language: int = 400,
) -> LanguageModel:
    """A model of the languages named in ``lang_col``; rows without a name or text are left out.

    Learns from about ``documents_per_language`` documents of each language,
    chosen by a hash of their id, so the model's size does not grow with the
    corpus. Without any named text the model knows no language.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)))
    chosen = named.where(F.pmod("draw", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    words = durable(
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("key"))
        .groupBy("lang", "key").agg(F.count("*").alias("n"))
    )
    letters = durable(
        words.select("lang", F.explode(_letter_groups(F.col("key"))).alias("key"), "n")
        .groupBy("lang", "key").agg(F.sum("n").alias("n"))
    )
    languages = sorted(sizes)
    return LanguageModel(
        languages, *_log_frequencies(words, languages, least=3), *_log_frequencies(letters, languages, least=5)
    )


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang`` and ``score`` (posterior probability, 0 to 1) of every row.

    Texts that are NULL or hold no letter are ``und`` with score 0. Ties go to
    the first language in alphabetical order. Every word of a text counts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    key = str(uuid.uuid4())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        identifier = once("language", key, lambda: Identifier(sent.value))
        for batch in batches:
            found = [identifier.identify(text) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "lang": [lang for lang, _ in found], "score": [score for _, score in found],
            })

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, f"id {source.schema['id'].dataType.simpleString()}, lang string, score double")
