"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text is the one with the highest sum of piece
scores. Pieces never reach from a character into a following word mark, so
each word is solved alone and its count remembered.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tavola.llm.workers import once

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
CAPACITY = 1 << 19
RUNS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@dataclass(frozen=True)
class Vocabulary:
    """Scores of text pieces. Unknown characters become one token per UTF-8 byte."""

    scores: dict[str, float]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The text pieces of a SentencePiece model file with byte fallback.

    By default the one in ``TOKENIZER_DIR``. Control and byte pieces never
    match text. Pieces that go on after a word mark inside them would break
    the word-by-word solution and are refused.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if any(MARK in piece.lstrip(MARK) for piece in scores):
        raise ValueError("the vocabulary has pieces that reach across words")
    return Vocabulary(scores)


class Counter(dict):
    """Number of tokens by word, solved when first met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        if len(self.automaton):
            self.automaton.make_automaton()

    def solve(self, word: str) -> int:
        """Pieces of the best segmentation of a word with its mark.

        Of equal segmentations of a beginning, the one with the longest last
        piece stays; a character is unknown only where no piece is just it.
        """
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        upcoming = next(matches, None)
        best, pieces = array("d", [0.0]), array("q", [0])
        for end in range(1, len(word) + 1):
            ending = []
            while upcoming and upcoming[0] == end - 1:
                ending.append(upcoming[1])
                upcoming = next(matches, None)
            top, count, single = None, 0, False
            for size, score in sorted(ending, reverse=True) if len(ending) > 1 else ending:
                total = best[end - size] + score
                single = single or size == 1
                if top is None or total > top:
                    top, count = total, pieces[end - size] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, count = best[end - 1] + self.unknown, pieces[end - 1] + len(word[end - 1].encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def __missing__(self, word: str) -> int:
        count = self.solve(MARK + word)
        if len(word) <= 64:
            if len(self) >= CAPACITY:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text, which gets a word mark in front; spaces are word marks too."""
        if not text:
            return 0
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.solve, RUNS.findall(MARK + text.replace(" ", MARK))))
        return sum(map(self.__getitem__, islice(text.split(" "), None)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; NULL and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = str(uuid.uuid4())

    @F.pandas_udf("long")
    def of_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = once("unigram", key, lambda: Counter(sent.value))
        for batch in texts:
            yield batch.map(counter.count).astype("int64")

    return docs.select(F.col(id_col).alias("id"), of_text(F.coalesce(F.col(text_col), F.lit(""))).alias("n_tokens"))
