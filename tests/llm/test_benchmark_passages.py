"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from embertrail.llm import decontaminate
from tests.llm.rows import document_rows, documents, prose


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


ITEMS = [
    (1, prose(99, 9000)[4000:4200]),
    (2, document_rows()[6][1].upper()),
    (2, "second text of the same item"),
    (3, "quick brown"),
    (4, "é"),
    (5, None),
    (6, "..."),
    (None, document_rows()[5][1]),
    (7, prose(12345, 30)),
    (8, document_rows()[6][1]),
]


def expected_rows():
    windows = defaultdict(set)
    for item, text in ITEMS:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(item)
    rows = Counter()
    for row in document_rows():
        text, hit, items = words(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= {str(x) for x in windows[tuple(text[i : i + size])] if x is not None}
        rows[row[0], len(text), len(hit), tuple(sorted(items))] += 1
    return rows


def test_hits_match_brute_force(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontaminate.contamination(documents(spark), items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected_rows()
    clean = decontaminate.drop_contaminated(documents(spark), items)
    assert clean.count() == sum(n for row, n in expected_rows().items() if not row[2])
    assert clean.columns == documents(spark).columns


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert decontaminate.contamination(documents(spark, []), items).count() == 0
    assert decontaminate.drop_contaminated(documents(spark), items.limit(0)).count() == len(document_rows())


def test_scans_of_many_texts_take_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [prose(i, 400) for i in range(2000)]})
    every = np.full(decontaminate.FILTER_SLOTS // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        counted = sum(sum(part.column("seen").to_pylist()) for part in decontaminate._seen(iter([texts]), every, [3]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 4 << 20 and counted == 2000 * 398
    assert peak < 32 << 20
