"""Encoding equals the tokenizers library, decoding is an exact round trip, and packing loses no token."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabtrail.llm.bpe import MergeAutomaton, decode_ids, encode_texts, read_tokenizer
from cabtrail.llm.packing import pack_documents, solve_repeats
from tests.llm.helpers import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def test_automaton_encodes_like_the_library(tokenizer_json, library):
    rng = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choice("ab \n'stehr1.,-= ") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    texts += ["  a  b\n\n c  ", "<|endoftext|>x <|endoftext|>", "it's we'll I'M", "-" * 300, "aaaa" * 50]
    automaton = MergeAutomaton(tokenizer_json)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == ids
        assert automaton.decode(automaton.encode(text)) == text


def test_encoding_keeps_other_columns(spark, tokenizer_json):
    docs = documents(spark, ODD_TEXTS, token_ids="clash", note="kept")
    back = decode_ids(encode_texts(docs, tokenizer_json), tokenizer_json)
    assert back.columns == ["doc_id", "text", "note", "token_ids", "decoded"]
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_texts(docs.limit(0), tokenizer_json).count() == 0


def test_packing_places_every_token_once(spark, tokenizer_json, library):
    texts = ODD_TEXTS + [prose(i, 5 * i) for i in range(60)]
    pieces = pack_documents(documents(spark, texts).coalesce(1), tokenizer_json, window=128).collect()
    found = {i: {} for i in range(len(texts))}
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4")
        assert len(ids) == p.length
        found[p.doc_id].update(zip(range(p.start, p.start + p.length), ids.tolist(), strict=True))
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [found[i][k] for k in range(len(expected))] == expected and len(found[i]) == len(expected)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled.values())[1:] == [128] * (len(filled) - 1)


def test_repeats_never_exceed_the_histogram():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 64, 3000), minlength=64)
    used = np.zeros(64, dtype=int)
    for lengths, repeats in solve_repeats(histogram, 64):
        assert sum(lengths) == 64
        np.add.at(used, list(lengths), repeats)
    assert (used <= histogram).all() and used.sum() > 0.8 * histogram.sum()
