"""BPE encoding and token counts against the tokenizers library, and round trips."""

from __future__ import annotations

import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import bpe, token_counts

tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabulary files")


@pytest.fixture(scope="module")
def byte_level():
    definition = bpe.vocabulary_file("byte_bpe_50k.json")
    return bpe.ByteBpe(definition), tokenizers.Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def word_level():
    definition = bpe.vocabulary_file("word_bpe_49k.json")
    return token_counts.WordCounter(definition, token_counts.frequent_lengths(definition)), tokenizers.Tokenizer.from_str(definition)


TEXTS = st.text(st.one_of(st.sampled_from(" \n\t\xa0'sStTlve<|endoftext|>ÀéΣİ́​\x1c\x85!?12"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_equal_the_library(byte_level, text):
    own, library = byte_level
    ids = library.encode(text, add_special_tokens=False).ids
    packed = own.encode(text)
    assert packed == struct.pack(f"<{len(ids)}I", *ids)
    assert own.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_a_word_is_remembered_once():
    own = bpe.ByteBpe(bpe.vocabulary_file("byte_bpe_50k.json"))
    own.encode("one two three, one")
    held = [text for part in vars(own).values() if isinstance(part, bpe.Recent) for text in part.new]
    assert sorted(held) == [" one", " three", " three,", " two", ",", "one"]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_counts_equal_the_library(word_level, text):
    own, library = word_level
    assert own.count([text.encode()]) == [len(library.encode(text, add_special_tokens=False).ids)]


def test_documents(odd_docs, odd_texts, byte_level, word_level):
    for row in bpe.encode_documents(odd_docs, bpe.vocabulary_file("byte_bpe_50k.json")).collect():
        text = odd_texts[row.doc_id] or ""
        ids = byte_level[1].encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids) and row.decoded == text
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    counted = token_counts.count_tokens(odd_docs, bpe.vocabulary_file("word_bpe_49k.json")).collect()
    assert len(counted) == len(odd_texts)
    for row in counted:
        text = odd_texts[row.doc_id] or ""
        tokens = len(word_level[1].encode(text, add_special_tokens=False).ids)
        assert tuple(row) == (row.doc_id, len(text.encode()), tokens, tokens > 2048)


def test_empty_and_unkeyed_tables(no_docs, unkeyed_docs):
    for job, name in ((bpe.encode_documents, "byte_bpe_50k.json"), (token_counts.count_tokens, "word_bpe_49k.json")):
        assert job(no_docs, bpe.vocabulary_file(name)).count() == 0
        assert sorted(r.n_tokens > 0 for r in job(unkeyed_docs, bpe.vocabulary_file(name)).collect()) == [False, True, True, True]
