"""Toxicity scores from a weighted lexicon, robust to disguised spelling.

Texts are folded first: look-alike letters, accents and digits or signs that
stand in for letters become plain letters, everything else a space. An
Aho-Corasick automaton then finds all lexicon entries and all exception
phrases in one pass. Matches inside an exception phrase do not count. The
weights found are set against the length of the text, and a logistic curve
turns the result into a score.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tavola.llm.storage import durable
from tavola.llm.workers import forget

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухівкмнтѕјԁɡαεικνορτυχ", "aeopcyxibkmhtsjdgaeiknoptux", strict=True))
#: Digits and signs that stand in for letters. ``l`` is read as ``i``, as ``1`` can be either.
STAND_INS = dict(zip("013457893@$l", "oieastbge" "asi", strict=True))
#: Harmless phrases with words that lexicons tend to hold; more are learned with the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser", "pond scum")
#: Clean texts that must hold a phrase with a lexicon word, and no toxic one, to make it an exception.
LEAST_CLEAN = 3
STEMS = range(4, 8)
#: Log odds below which a term says too little to be an entry.
LEAST_WEIGHT = 2.5


class _Folding(dict):
    """Plain letter, or a space, for every code point; made when first met.

    Accents that follow their letter and invisible characters leave nothing.
    """

    def __missing__(self, point: int) -> str:
        if unicodedata.category(chr(point)) in ("Mn", "Me", "Cf"):
            self[point] = ""
            return ""
        char = unicodedata.normalize("NFKD", chr(point))[0].lower()[0]
        char = LOOK_ALIKES.get(char, char)
        char = STAND_INS.get(char, char)
        self[point] = char if char.isalpha() else " "
        return self[point]


FOLDING = _Folding()


def fold(text: str) -> str:
    """The folded text, with single spaces between and around its words."""
    return f" {' '.join(text.translate(FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded entries, and the logistic curve over a text's weight.

    An entry starts with a space; one that also ends with a space is a whole
    word or phrase, any other the beginning of words.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -1.0


class Scorer:
    """Finds the entries of a lexicon in texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            entry = fold(phrase)
            self.automaton.add_word(entry, (len(entry), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def weight(self, text: str | None) -> float:
        """Summed weights outside exception phrases, per root of the number of words."""
        if not text or not len(self.automaton):
            return 0.0
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        excused = sorted((start, end) for start, end, weight in found if weight is None)
        starts = [start for start, _ in excused]
        # How far the phrases reach that start no later: a match is inside one of them if it ends before that.
        reach = [-1, *accumulate((end for _, end in excused), max)]
        total = sum(
            weight for start, end, weight in found
            if weight is not None and reach[bisect_right(starts, start)] < end
        )
        return total / max(1, folded.count(" ") - 1) ** 0.5

    def phrases(self, text: str) -> set[str]:
        """Every pair of neighbouring words one of which holds an entry."""
        words = fold(text).split()
        held = {word for word in set(words) if next(self.automaton.iter(f" {word} "), None)} if len(self.automaton) else ()
        return {f"{a} {b}" for a, b in pairwise(words) if a in held or b in held}

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.lexicon.slope * self.weight(text) + self.lexicon.offset))))


def terms(text: str) -> set[str]:
    """Whole words and word beginnings of a text, as lexicon entries."""
    words = {word for word in fold(text).split() if 2 < len(word) < 40}
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in STEMS if n <= len(word)}


def choose_entries(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log odds of the terms that occur significantly more often in toxic texts.

    The likelihood ratio must stand out among all terms tried. Of a word and
    its beginnings only the most telling one is kept, the longest if they tie.
    """
    least = 2 * np.log(max(2, len(toxic) + len(clean))) + 2
    found = []
    for term, hits in toxic.items():
        misses = clean[term]
        weight = np.log((hits + 0.5) / (n_toxic + 1)) - np.log((misses + 0.5) / (n_clean + 1))
        if hits < 3 or weight < LEAST_WEIGHT:
            continue
        share = (hits + misses) / (n_toxic + n_clean)
        ratio = 2 * sum(
            seen * np.log(seen / (n * rate))
            for n, part in ((n_toxic, hits), (n_clean, misses))
            for seen, rate in ((part, share), (n - part, 1 - share)) if seen
        )
        if ratio > least:
            found.append((-ratio, -len(term), term, float(weight)))
    kept: dict[str, float] = {}
    for _, _, term, weight in sorted(found):
        stem = term.rstrip()
        if not any(stem.startswith(k.rstrip()) or k.startswith(stem) for k in kept):
            kept[term] = weight
    return kept


def fit_curve(weights: np.ndarray, toxic: np.ndarray, rate: float) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression on one feature.

    ``rate`` is the share of toxic texts to assume in place of the sample's own.
    """
    x = np.column_stack([weights, np.ones(len(weights))])
    share = toxic.mean()
    each = np.where(toxic == 1, rate / max(share, 1e-9), (1 - rate) / max(1 - share, 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        bend = x.T @ (x * (each * p * (1 - p))[:, None]) + np.diag([1e-2, 1e-3])
        step = np.linalg.solve(bend, x.T @ (each * (toxic - p)) - np.array([1e-2, 1e-3]) * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def _copy_keys(texts: pd.Series) -> pd.Series:
    """A number that copies of a text, edited ones as a rule too, have in common.

    Without it the words of one much-copied text would pass for a trait of its
    class.
    """
    def key(text: str) -> int:
        words = text.encode().split()
        return min(map(xxh64_intdigest, map(b" ".join, zip(words, words[1:], words[2:], strict=False))), default=0) >> 1

    return texts.map(key).astype("int64")


def _count_terms(sample: DataFrame, terms_of: Callable[[str], set[str]]) -> tuple[Counter, Counter]:
    """How many toxic and how many clean texts hold each term; those in fewer than three texts are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(terms_of(text))
        yield pd.DataFrame(
            [(term, toxic, n) for toxic, counted in enumerate(seen) for term, n in counted.items()],
            columns=["term", "toxic", "n"],
        )

    counted = (
        sample.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long").groupBy("term")
        .agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("hits"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("misses"))
        .where("hits + misses >= 3")
    )
    rows = counted.collect()
    return tuple(Counter({row["term"]: row[side] for row in rows}) for side in ("hits", "misses"))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    documents_per_class: int = 3000, exceptions: Iterable[str] = EXCEPTIONS,
) -> Lexicon:
    """A lexicon learned from texts labelled 1 (toxic) or 0; other labels are left out.

    Uses about ``documents_per_class`` labelled documents of each class,
    chosen by a hash of their id. Without texts of both classes the lexicon is
    empty and every score is low. Phrases that hold an entry, but stand in clean
    texts only, are added to the ``exceptions``.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic")
    )
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if set(sizes) != {0, 1}:
        return Lexicon({}, tuple(exceptions))
    share = F.when(F.col("toxic") == 1, documents_per_class / sizes[1]).otherwise(documents_per_class / sizes[0])
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < share * (1 << 30))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # The chosen labels are bounded by documents_per_class, so every executor can hold them.
    drawn = source.join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    sample = durable(
        drawn.select("text", "toxic", F.pandas_udf(_copy_keys, "long")("text").alias("copies"))
        .dropDuplicates(["copies", "toxic"])
    )

    hits, misses = _count_terms(sample, terms)
    found = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if set(found) != {0, 1}:
        return Lexicon({}, tuple(exceptions))
    entries = choose_entries(hits, misses, found[1], found[0])
    toxic_phrases, clean_phrases = _count_terms(sample, Scorer(Lexicon(entries, ())).phrases)
    harmless = sorted(p for p, n in clean_phrases.items() if n >= LEAST_CLEAN and not toxic_phrases[p])
    plain = Lexicon(entries, (*exceptions, *harmless))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(plain)
        for batch in batches:
            yield pd.DataFrame({"weight": batch["text"].map(scorer.weight).astype(float), "toxic": batch["toxic"]})

    weighed = sample.mapInPandas(weigh, "weight double, toxic int").toPandas()
    slope, offset = fit_curve(
        weighed["weight"].to_numpy(), weighed["toxic"].to_numpy(), sizes[1] / (sizes[0] + sizes[1])
    )
    return Lexicon(plain.weights, plain.exceptions, slope, offset)


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col``, which replaces a column of that name.

    NULL, empty and wordless texts get the score of a text without matches.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget()
        scorer = Scorer(sent.value)
        for texts in batches:
            yield texts.map(scorer.score).astype(float)

    return docs.withColumn(score_col, of_text(F.col(text_col)))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score below ``limit``, columns unchanged."""
    name = "_toxicity" + "_" * max(map(len, docs.columns))
    return score(docs, lexicon, text_col, name).where(F.col(name) < limit).drop(name)
