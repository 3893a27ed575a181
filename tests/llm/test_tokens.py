"""Token ids against the public libraries, and exact round trips."""

from __future__ import annotations

import os
import random
from array import array

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tavola.llm import byte_bpe, range_coder, token_files, unigram
from tavola.llm.range_coder import decode_block, encode_block

PARTS = ["a", "B", "12", " ", "  ", "\n", "\t", "é", "'s", "'ll", "!", "the", "ing", "中文", "<|endoftext|>", "ß", "🎉", "hello"]


def texts(n: int) -> list[str]:
    draw = random.Random(1)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 15))) for _ in range(n)] + ["ab" * 5000, " " * 300]


def test_byte_bpe_agrees_with_tiktoken():
    codec = byte_bpe.Codec(byte_bpe.read_ranks())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text in texts(3000):
        ids = codec.encode(text)
        assert list(memoryview(ids).cast("I")) == other.encode_ordinary(text), text
        assert codec.decode(ids).decode() == text


def test_byte_bpe_handles_odd_rows(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks()
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == odd_docs.count()
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(r.text or "" for r in odd_docs.collect())
    once = byte_bpe.encode(odd_docs, ranks, decoded=True)
    assert sorted(once.collect(), key=repr) == sorted(rows, key=repr)
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_very_long_pieces_are_merged_alike(monkeypatch):
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks())
    piece = b"anbanana" * 500
    short = byte_bpe.merge(piece, ranks)
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 10)
    assert byte_bpe.merge(piece, ranks) == short


@pytest.mark.parametrize("size", [0, 1, 2, 511, 512, 513, 5000])
@pytest.mark.parametrize("top", [1, 5, 50257])
def test_blocks_round_trip(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    found, lengths = decode_block(encode_block(ids, np.array([size]), 50257), 50257)
    assert (found == ids).all() and lengths.tolist() == [size]


def test_damaged_block_is_refused():
    block = bytearray(encode_block(np.arange(100, dtype=np.uint32), np.array([100]), 50257))
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(block), 50257)


def test_token_files_keep_order_and_ids(spark, odd_docs, no_docs, tmp_path):
    contents = token_files.read_tokenizer()
    token_files.write(odd_docs, f"{tmp_path}/odd", contents, end_id=2)
    rows = token_files.read(spark, f"{tmp_path}/odd").collect()
    tokenizer = token_files.load(contents)
    start = 0
    for row, doc in zip(
        sorted(rows, key=lambda r: r.start),
        sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")), strict=True,
    ):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (row.id, row.start, row.n_tokens, bytes(row.ids)) == (doc.doc_id, start, len(ids), array("I", ids).tobytes())
        start += len(ids)
    token_files.write(no_docs, f"{tmp_path}/none", contents, end_id=2)
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def test_texts_encoded_together_have_the_ids_of_the_library(monkeypatch):
    contents = token_files.read_tokenizer()
    tokenizer, encode = token_files.load(contents), token_files.TextEncoder(contents)
    some = ["", *texts(3000), "don't 'sa x'll\tÉté,\n\nß. a\x1cb \x7f \xa0c"]
    monkeypatch.setattr(token_files, "CHUNKS_KEPT", 500)
    for part in (some, some[::-1], some[:1]):
        ids, lengths = encode(part)
        for text, found in zip(part, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_equal_words_reach_the_library_once(monkeypatch):
    encode, sent = token_files.TextEncoder(token_files.read_tokenizer()), []
    pieces = encode._pieces
    monkeypatch.setattr(encode, "_pieces", lambda new: sent.extend(new) or pieces(new))
    encode(["one two, two", "three two"])
    encode(["four two one"])
    assert len(sent) == len(set(sent)) and {" one", " two", ","} < set(sent)


def test_unigram_counts_agree_with_tokenizers(odd_docs, no_docs):
    file = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE))
    pieces = [(file.id_to_piece(i), file.get_score(i)) for i in range(len(file))]
    other = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    vocabulary = unigram.read_vocabulary()
    counter = unigram.Counter(vocabulary)
    for text in texts(2000):
        assert counter.count(text) == (len(other.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text
    rows = unigram.count_tokens(odd_docs, vocabulary).collect()
    assert len(rows) == odd_docs.count() and min(r.n_tokens for r in rows) == 0
    assert unigram.count_tokens(no_docs, vocabulary).count() == 0


def test_rare_ids_can_be_coded_in_a_very_long_block(monkeypatch):
    model = range_coder.Model(1, 1000)
    model.counts[5] = 1 << 25
    model.predict()
    assert np.diff(model.ends).min() > 0
    monkeypatch.setattr(range_coder, "ID_BITS", 12)
    ids = np.random.default_rng(2).integers(0, 1000, 100_000).astype(np.uint32)
    found, _ = decode_block(encode_block(ids, np.array([len(ids)]), 1000), 1000)
    assert (found == ids).all()
