"""Proposed and checked tokens against exact merging by the tokenizers library."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from embertrail.llm import word_bpe
from tests.llm.rows import document_rows, documents

with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
    DEFINITION = file.read()
VOCABULARY = word_bpe.WordVocabulary(DEFINITION)
LIBRARY = Tokenizer.from_str(DEFINITION)
LIBRARY.encode_special_tokens = True


def test_documents_encode_and_decode_as_in_the_library(spark):
    encoded = word_bpe.encode(documents(spark), DEFINITION)
    found = word_bpe.decode(encoded, DEFINITION).collect()
    ids = [(r[0], LIBRARY.encode(r[1] or "", add_special_tokens=False).ids) for r in document_rows()]
    expected = Counter((i, tuple(tokens), LIBRARY.decode(tokens, skip_special_tokens=False)) for i, tokens in ids)
    assert Counter((r.doc_id, tuple(r.tokens), r.decoded) for r in found) == expected
    assert word_bpe.decode(word_bpe.encode(documents(spark, []), DEFINITION), DEFINITION).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcdeinorst", min_size=1, max_size=12) | st.text(st.characters(codec="utf-8"), min_size=1), min_size=1))
def test_every_word_gets_the_tokens_of_exact_merging(words):
    letters = word_bpe._byte_letters()
    found = VOCABULARY.encode_words(words)
    for word, start, length in zip(words, found.starts, found.lengths):
        merged = LIBRARY.model.tokenize("".join(letters[byte] for byte in word.encode()))
        assert found.ids[start : start + length].tolist() == [token.id for token in merged]


def test_proposals_that_merging_would_not_give_are_found_out():
    def ids(*texts):
        return [VOCABULARY.texts.index(text) for text in texts]

    words = ["abc", "strength", "wherein", "aaaaaaa", "thing" * 3]
    rows = [[t.id for t in LIBRARY.model.tokenize(word)] for word in words]
    pairs = [(a, b) for row in rows for a, b in zip(row, row[1:])]
    assert VOCABULARY.stay_apart(*np.array(pairs).T).all()
    # "in" is merged first of all, so "i" and "n" cannot end up side by side.
    assert not VOCABULARY.stay_apart(np.array(ids("i")), np.array(ids("n"))).any()
