"""Splitting texts into the pre-tokens of a BPE, numbered within runs of documents.

Words are found by numpy over the code points of many texts at once: a word
begins where the class of the characters changes, with a few exceptions that
the split patterns make.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from embertrail.llm.texts import flat_bytes, slices

# The split pattern published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = range(4)

# Text bytes whose distinct words are numbered and sent together.
RUN_BYTES = 32 << 20

# Text bytes split at once, few enough for the processor's caches.
PART_BYTES = 1 << 19

_RADIX = 0x9E3779B97F4A7C15


def _table(letters: Iterator[tuple[int, int]], numbers: Iterator[tuple[int, int]]) -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    for kind, spans in ((LETTER, letters), (NUMBER, numbers)):
        for begin, end in spans:
            classes[begin:end] = kind
    for match in regex.finditer(r"\p{White_Space}", "".join(map(chr, range(0x3001)))):
        classes[match.start()] = SPACE
    return classes


@lru_cache(maxsize=1)
def unicode_classes() -> np.ndarray:
    """Class of each code point by the current Unicode version."""
    # Surrogates, which no text holds, are left in place so that places are code points.
    every = "".join(map(chr, range(0x110000)))
    return _table(*((m.span() for m in regex.finditer(pattern, every)) for pattern in (r"\p{L}+", r"\p{N}+")))


@lru_cache(maxsize=1)
def tokenizers_classes() -> np.ndarray:
    """The same by the older Unicode version that the tokenizers library knows."""
    found = []
    for pattern in (r"\p{L}+", r"\p{N}+"):
        split, spans = Split(Regex(pattern), "removed", invert=True), []
        for begin, end in ((0, 0xD800), (0xE000, 0x34000)):  # no letters or numbers lie beyond
            every = "".join(map(chr, range(begin, end)))
            spans += [(begin + a, begin + b) for _, (a, b) in split.pre_tokenize_str(every)]
        found.append(spans)
    return _table(*found)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _join_contractions(points: np.ndarray, kinds: np.ndarray, first: np.ndarray, begins: np.ndarray) -> None:
    """Let 's 't 'm 'd 're 've 'll be words where an apostrophe begins one."""
    at = np.flatnonzero((points == ord("'")) & begins)
    at = at[at + 1 < len(points)]
    at = at[(kinds[at + 1] == LETTER) & ~first[at + 1]]
    one = points[at + 1]
    after = np.minimum(at + 2, len(points) - 1)
    two = np.where((at + 2 < len(points)) & ~first[at + 2], points[after], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[at[short | long] + 1] = False
    for ends in (at[short] + 2, at[long] + 3):
        begins[ends[ends < len(points)]] = True


def byte_level_words(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every match of ``PATTERN``; together they cover all texts.

    ``first`` marks where texts begin, and has one entry more than ``points``.
    """
    kinds = classes[points]
    begins = first[:-1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before another character stands alone or, if it is a space, begins that word.
    after = np.flatnonzero(begins[1:] & (kinds[:-1] == SPACE) & ~first[1:-1]) + 1
    begins[after - 1] = True
    begins[after] = points[after - 1] != ord(" ")
    _join_contractions(points, kinds, first, begins)
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(points))


def spaceless_words(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of letters, of other characters, and of every digit, without white space."""
    kinds = classes[points]
    begins = first[:-1] | (kinds == NUMBER)
    begins[1:] |= kinds[1:] != kinds[:-1]
    _join_contractions(points, kinds, first, begins)
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(points))
    words = kinds[starts] != SPACE
    return starts[words], ends[words]


class _Part:
    """Words of consecutive texts: how many each has, where they lie, and a hash of each."""

    def __init__(self, column: pa.Array, find: Callable, classes: np.ndarray):
        data, offsets = flat_bytes(column)
        self.text = data.tobytes().decode()
        points = self.points()
        # Bytes that continue a character do not count.
        bounds = offsets if len(points) == len(data) else np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        first = np.zeros(len(points) + 1, dtype=bool)
        first[bounds] = True
        self.starts, ends = find(points, first, classes)
        self.lengths = ends - self.starts
        self.sizes = np.diff(np.searchsorted(self.starts, bounds))
        sums = np.zeros(len(points) + 1, np.uint64)
        room = 1 << len(points).bit_length()
        np.cumsum((points + np.uint64(1)) * _powers(_RADIX, room)[: len(points)], dtype=np.uint64, out=sums[1:])
        self.hashes = (sums[ends] - sums[self.starts]) * _powers(pow(_RADIX, -1, 1 << 64), room)[self.starts]

    def points(self) -> np.ndarray:
        return np.frombuffer(self.text.encode("utf-32-le"), np.uint32)

    def words(self, places: np.ndarray) -> list[str]:
        starts = self.starts[places]
        return [self.text[a:b] for a, b in zip(starts.tolist(), (starts + self.lengths[places]).tolist())]

    def holds(self, at: np.ndarray, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bool:
        """Whether the words are those numbered ``at``, whose ``letters`` are given end to end."""
        if (self.lengths != lengths[at]).any():
            return False
        ends = np.cumsum(self.lengths)
        steps = np.arange(ends[-1] if len(ends) else 0)
        begun = ends - self.lengths
        own = self.points()[steps + np.repeat(self.starts - begun, self.lengths)]
        return bool((own == letters[steps + np.repeat(starts[at] - begun, self.lengths)]).all())


def _numbered(parts: list[_Part]) -> tuple[list[str], np.ndarray]:
    """The distinct words of all parts, and which of them is at each place."""
    at, _ = pd.factorize(np.concatenate([part.hashes for part in parts]))
    new = np.flatnonzero(at > np.maximum.accumulate(np.append(-1, at))[:-1])
    bounds = np.cumsum([0, *(len(part.hashes) for part in parts)])
    cuts = np.searchsorted(new, bounds)
    words = [w for i, part in enumerate(parts) for w in part.words(new[cuts[i] : cuts[i + 1]] - bounds[i])]
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    if all(part.holds(at[a:b], letters, starts, lengths) for part, a, b in zip(parts, bounds, bounds[1:])):
        return words, at
    # Two words have the same hash, so the words themselves are compared.
    every = [word for part in parts for word in part.words(np.arange(len(part.hashes)))]
    at, distinct = pd.factorize(np.array(every, object))
    return distinct.tolist(), at


class Run:
    """Consecutive documents, their distinct words numbered, and the word at every position."""

    def __init__(self, docs: pa.RecordBatch, find: Callable = byte_level_words, classes: np.ndarray | None = None):
        known = unicode_classes() if classes is None else classes
        batches = list(slices([docs], limit=PART_BYTES))
        found = [_Part(batch.column("text"), find, known) for batch in batches]
        words, at = _numbered(found) if found else ([], np.empty(0, np.int64))
        self.words = dict(zip(words, range(len(words))))
        bounds = np.cumsum([0, *(len(part.hashes) for part in found)])
        self.parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = [
            (batch, part.sizes, at[a:b].astype(np.uint32)) for batch, part, a, b in zip(batches, found, bounds, bounds[1:])
        ]


def split_words(text: str | None) -> list[str]:
    """The pre-tokens of a text in order; together they are the text."""
    run = Run(pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"]))
    words = list(run.words)
    return [words[i] for _, _, at in run.parts for i in at.tolist()]


def runs(
    batches: Iterator[pa.RecordBatch],
    find: Callable = byte_level_words,
    classes: np.ndarray | None = None,
    limit: int = RUN_BYTES,
) -> Iterator[Run]:
    """Runs of about ``limit`` bytes of text."""
    for docs in slices(batches, limit=limit):
        yield Run(docs, find, classes)


class WordIds:
    """Token ids of numbered words, kept end to end."""

    def __init__(self, lengths: np.ndarray, ids: np.ndarray):
        self.lengths, self.ids = lengths.astype(np.int64), ids
        self.starts = np.cumsum(self.lengths) - self.lengths

    def place(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``at`` each position, and where each document's ids start and end."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(int(lengths.sum())) + np.repeat(self.starts[at] - ends + lengths, lengths)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
