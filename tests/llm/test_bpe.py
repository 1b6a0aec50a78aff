"""Encoding and decoding equal the tokenizers library's on the same vocabulary."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoweft.llm.bpe import WordBpe, encode_and_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n ", "Hello world's 123 don't!!", "ΣΑΣ İstanbul ǅ", "é é \x1c x\x1dy \x85z​q", "<|endoftext|> a<|startoftext|>b <|x|>",
    "日本語テキスト 😀👍🏽 ½ ² ٣", "a" * 3000, "ab" * 700, "word " * 500, "###&&& $$$ _under_score_ x_1", "'s't're'VE'm",
]


@pytest.fixture(scope="module")
def both():
    with open(PATH, encoding="utf-8") as f:
        return WordBpe(f.read()), Tokenizer.from_file(PATH)


def _same(both, texts):
    own, library = both
    for text, ids in zip(texts, own.encode_texts(texts)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint16).tolist() == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False), text


def test_odd_texts(both):
    _same(both, ODD)


def test_lower_cased_text_is_no_special_token(both):
    _same(both, ["<|ENDOFTEXT|>", "a <|EndOfText|> b<|endoftext|>"])


def test_words_are_encoded_right_after_others_were_forgotten(both, monkeypatch):
    monkeypatch.setattr("geoweft.llm.bpe.KEPT_WORDS", 8)
    for turn in range(6):
        _same(both, [" ".join(f"word{n}, again" for n in range(turn, turn + 9)), "<|endoftext|> word1, x", None])


def test_real_texts_and_table(both, spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string")
    rows = docs.union(extra).collect()
    got = {r.doc_id: r for r in encode_and_decode(docs.union(extra)).collect()}
    for r in rows:
        ids = both[1].encode(r.text or "", add_special_tokens=False).ids
        text = both[1].decode(ids, skip_special_tokens=False)
        assert got[r.doc_id].n_tokens == len(ids)
        assert got[r.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[r.doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert encode_and_decode(docs.limit(0)).count() == 0
