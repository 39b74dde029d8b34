"""Token ids against the tokenizer libraries, and round trips."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from embertrail.llm import byte_bpe, token_files
from embertrail.llm.pretokens import PATTERN, split_words
from tests.llm.rows import document_rows, documents

VOCABULARY = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LIBRARY = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(VOCABULARY.ranks_file), special_tokens={}
)


def test_encoding_matches_library_and_decodes(spark):
    found = byte_bpe.decode(byte_bpe.encode(documents(spark), VOCABULARY), VOCABULARY).collect()
    expected = Counter((r[0], tuple(LIBRARY.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in document_rows())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist()), bytes(r.decoded)) for r in found) == expected
    assert byte_bpe.encode(documents(spark, []), VOCABULARY).count() == 0


def test_last_stage_returns_the_decoded_texts(spark):
    _, last = corpus_pipeline.STAGES[-1]
    found = last(spark, documents(spark), "").collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in found) == Counter((r[0], (r[1] or "").encode()) for r in document_rows())


@settings(deadline=None, max_examples=300)
@given(st.text(st.characters(codec="utf-8"), max_size=30) | st.text(st.characters(max_codepoint=0x250), max_size=30))
def test_words_encode_as_their_text(text):
    assert "".join(split_words(text)) == text
    assert [i for word in split_words(text) for i in LIBRARY.encode_ordinary(word)] == LIBRARY.encode_ordinary(text)


def test_token_files_hold_all_ids_in_order(spark, work):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    token_files.write_token_files(documents(spark), definition, f"{work}/files")
    found = token_files.read_token_files(spark, f"{work}/files").orderBy("start").collect()
    at = 0
    for row in found:
        assert row.start == at
        at += len(row.tokens) // 4
    order = [(r.doc_id is not None, r.doc_id or 0) for r in found]
    assert order == sorted(order)
    expected = Counter((r[0], *library.encode(r[1] or "", add_special_tokens=False).ids, 2) for r in document_rows())
    assert Counter((r.doc_id, *np.frombuffer(r.tokens, "<u4").tolist()) for r in found) == expected


def test_planes_round_trip():
    for size in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 5):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint32)
        assert (token_files.unpack_planes(*token_files.pack_planes(ids)) == ids).all()
