"""Ranked documents against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from embertrail.llm import lexical_search
from tests.llm.rows import document_rows, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    n_docs, length = sum(1 for _, t in held if t), sum(t.total() for _, t in held)
    df = Counter(term for _, t in held for term in t)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, there in held:
            m = 25 + 75 * there.total() * n_docs // max(length, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * there[t] // (1000 * there[t] + 8 * m))
                for t, times in terms(text).items()
                if t in there
            )
            scores.append((-score, doc_id is None, doc_id))
        best = [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
        found.extend(best)
    return sorted(found, key=str)


ITEMS = [(1, "the quick brown fox, the fox"), (2, "Ü ß 中文"), (3, None), (4, ""), (5, "nowhere to be found zzz"), (6, prose(7, 300)), (6, "tall tree")]


def result(spark, docs, items, top=10) -> list[tuple]:
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    return sorted(map(tuple, lexical_search.search(docs, frame, top).collect()), key=str)


def test_odd_rows(spark):
    assert result(spark, documents(spark), ITEMS) == ranked(document_rows(), ITEMS, 10)
    assert result(spark, documents(spark, []), ITEMS) == []
    assert result(spark, documents(spark), []) == []


@pytest.mark.parametrize("top", [1, 10])
def test_skipping_loses_no_document(spark, monkeypatch, top):
    # Words of very unequal frequency, in more stretches than one.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60))), None, None, None, None) for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, weights, k=12))) for i in range(25)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    assert result(spark, documents(spark, rows), items, top) == ranked(rows, items, top)
