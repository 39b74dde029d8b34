"""BPE with word ends, encoded by proposing tokens and checking that exact merging gives them.

The longest tokens that fit, from left to right, are nearly always what
merging yields, and much faster to find.  Merging yields a row of tokens
exactly if it yields each token from its own characters and no merge across
two neighbours would have come before the merges that made them.  Both are
tested for all words at once; only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from embertrail.llm.pretokens import WordIds, runs, spaceless_words, tokenizers_classes
from embertrail.llm.texts import slices
from embertrail.sources.tables import read_table

_NEVER = np.iinfo(np.int64).max

# Added to the last byte of a word, so that tokens which end a word differ from others.
_LAST = 256

# Characters that composing leaves alone.
_COMPOSED = re.compile("[\\x00-\\u024f\\u2010-\\u2027\\u2030-\\u205e\\u20ac\\u2122]*")


class WordVocabulary:
    """A BPE of the tokenizers library over bytes, with a suffix on tokens that end a word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        ids: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.texts = [""] * self.tokenizer.get_vocab_size()
        for text, number in self.tokenizer.get_vocab().items():
            self.texts[number] = text
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        # The parts that each token is merged from, and when: the place of its merge in the list.
        self.left, self.right = np.full((2, len(self.texts)), -1, np.int64)
        self.made = np.full(len(self.texts), -1, np.int64)
        pairs = np.array([(ids[a], ids[b], ids[a.removesuffix(suffix) + b]) for a, b in merges], np.int64).reshape(-1, 3)
        # Of two merges that make the same token, the earlier one counts; the other makes the token's test fail.
        order = np.arange(len(pairs))[::-1]
        self.left[pairs[order, 2]], self.right[pairs[order, 2]], self.made[pairs[order, 2]] = *pairs[order, :2].T, order
        keys = self._key(pairs[:, 0], pairs[:, 1])
        self.merge_order = np.argsort(keys)
        self.merge_keys = keys[self.merge_order]
        self.whole = self._whole()
        self.longest = self._automaton(ids, suffix)

    def _key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.texts) + b

    def _merged_at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place in the list of the merge of each ``a`` with ``b``."""
        if not len(self.merge_keys):
            return np.full(len(a), _NEVER)
        keys = self._key(a, b)
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_order[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across each pair of neighbours comes before the merges that made them.

        The merges are taken back, latest first.  Whenever the pieces that
        then meet could be merged before the one taken back, merging would have
        gone another way.  Of equal merges the left one comes first.  ``until``
        is when the pair itself is merged, if it is.
        """
        apart = np.ones(len(a), dtype=bool)
        until = np.full(len(a), _NEVER) if until is None else until
        here = np.arange(len(a))
        while len(here):
            crossed = self._merged_at(a, b) < until
            apart[here[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            a, b, made_a, made_b, here = a[go], b[go], made_a[go], made_b[go], here[go]
            later = made_a > made_b
            until = np.where(later, made_a, made_b + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return apart

    def _whole(self) -> np.ndarray:
        """Whether merging a token's characters gives that token."""
        whole = self.made < 0
        merged = np.flatnonzero(~whole)
        merged = merged[np.argsort(self.made[merged])]
        apart = self.stay_apart(self.left[merged], self.right[merged], self.made[merged])
        for token, fine in zip(merged.tolist(), apart.tolist()):
            whole[token] = fine and whole[self.left[token]] and whole[self.right[token]]
        return whole

    def _automaton(self, ids: dict[str, int], suffix: str) -> ahocorasick.Automaton:
        """Finds the longest tokens in bytes written as characters."""
        code = {letter: byte for byte, letter in enumerate(_byte_letters())}
        found = ahocorasick.Automaton()
        for text, number in ids.items():
            points = [code[letter] for letter in text.removesuffix(suffix)]
            if text.endswith(suffix):
                points[-1] += _LAST
            found.add_word("".join(map(chr, points)), number)
        found.make_automaton()
        return found

    def normalized(self, text: str | None) -> str:
        """The text composed and in lower case."""
        if text and not _COMPOSED.fullmatch(text):
            return self.tokenizer.normalizer.normalize_str(text)
        return (text or "").lower()

    def encode_words(self, words: list[str]) -> WordIds:
        """Token ids of each word; words are not empty."""
        coded = [word.encode() for word in words]
        last = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))) - 1
        points = np.frombuffer(b"".join(coded), np.uint8).astype("<u4")
        points[last] += _LAST
        matches = np.array(list(self.longest.iter_long(points.tobytes().decode("utf-32-le"))), np.int64).reshape(-1, 2)
        ends, tokens = matches.T
        word = np.searchsorted(last, ends)
        same = word[1:] == word[:-1]
        wrong = np.zeros(len(words), dtype=bool)
        wrong[word[~self.whole[tokens]]] = True
        a, b = tokens[:-1][same], tokens[1:][same]
        wrong[word[1:][same][~self.stay_apart(a, b)]] = True
        lengths = np.bincount(word, minlength=len(words))
        if not wrong.any():
            return WordIds(lengths, tokens.astype(np.uint32))
        letters = _byte_letters()
        merged = {
            i: [t.id for t in self.tokenizer.model.tokenize("".join(map(letters.__getitem__, coded[i])))]
            for i in np.flatnonzero(wrong).tolist()
        }
        lengths[wrong] = [len(ids) for ids in merged.values()]
        out = np.empty(int(lengths.sum()), np.uint32)
        mended = np.repeat(wrong, lengths)
        out[~mended] = tokens[~wrong[word]]
        out[mended] = [i for ids in merged.values() for i in ids]
        return WordIds(lengths, out)


@lru_cache(maxsize=1)
def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in kept else next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> WordVocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordVocabulary(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text: doc_id and tokens (array<int>), one row per row of ``docs``.

    ``definition`` is the JSON text of the vocabulary.  Null and empty texts,
    and those of white space alone, have no tokens; names of special tokens
    in a text are ordinary text.
    """
    context = docs.sparkSession.sparkContext
    shared, classes = context.broadcast(definition), context.broadcast(tokenizers_classes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for run in runs(_normalized(batches, vocabulary), spaceless_words, classes.value):
            words = vocabulary.encode_words(list(run.words))
            for part, sizes, at in run.parts:
                ids, bounds = words.place(at, sizes)
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, tokens array<int>")


def _normalized(batches: Iterator[pa.RecordBatch], vocabulary: WordVocabulary) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = pa.array([vocabulary.normalized(text) for text in part.column("text").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts], ["doc_id", "text"])


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the tokens' texts, word ends included, with a space between.

    The vocabulary has no rule that joins tokens into running text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _vocabulary(shared.value).texts
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                joined = [" ".join(map(texts.__getitem__, ids)) for ids in part.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(joined, pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(scan, "doc_id bigint, tokens array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document: its number of tokens, and digests of their ids and of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    found = decode(encode(read_table(spark, tables_dir, "documents"), definition), definition)
    return found.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
