"""Exact and near duplicates against brute force on small and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from embertrail.llm import exact_dedup, simhash
from embertrail.llm.components import connected_components
from embertrail.llm.exact_dedup import EXACT_DUPLICATES_SQL, DigestIndex
from tests.compare import spark_rows
from tests.llm.rows import document_rows, documents


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).digest()


def test_exact_groups_match_brute_force(spark):
    groups = defaultdict(list)
    for row in document_rows():
        groups[digest(row[1])].append(row[0])
    expected = Counter()
    for row in document_rows():
        ids = groups[digest(row[1])]
        first = min((i for i in ids if i is not None), default=None)
        expected[row[0], digest(row[1]), first, len(ids), row[0] == first] += 1
    found = exact_dedup.duplicate_groups(documents(spark), exact_dedup.new_index(spark))
    assert spark_rows(found) == expected


def test_exact_dedup_keeps_one_whole_row_and_remembers_it(spark, work):
    index = DigestIndex(spark, f"{work}/index", 4)
    kept = exact_dedup.drop_duplicates(documents(spark), index).collect()
    assert len(kept) == len({digest(row[1]) for row in document_rows()}) == len({digest(r.text) for r in kept})
    assert all(r.digest in ("clash", None) for r in kept)
    again = DigestIndex(spark, f"{work}/index", 4)
    news = [(500, "never seen", "en", "s", "", 0), (501, document_rows()[3][1], "en", "s", "", 0)]
    assert [r.doc_id for r in exact_dedup.drop_duplicates(documents(spark, news), again).collect()] == [500]
    assert exact_dedup.drop_duplicates(documents(spark, []), again).count() == 0


def test_exact_duplicates_match_sql(spark, tiny):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tiny}/documents.parquet')")
    expected = Counter(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert spark_rows(exact_dedup.exact_duplicates(spark, tiny)) == expected


def fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x20\\x09-\\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_near_duplicates_match_brute_force(spark):
    prints = {row[1]: fingerprint(row[1]) for row in document_rows()}
    groups = components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for row in document_rows():
        if row[0] is not None:
            group = groups[prints[row[1]]]
            first[group] = min(row[0], first.get(group, row[0]))
    expected = Counter((r[0], prints[r[1]], first.get(groups[prints[r[1]]])) for r in document_rows())
    found = simhash.near_duplicate_groups(documents(spark)).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = simhash.drop_near_duplicates(documents(spark)).collect()
    assert len(kept) == len(set(groups.values()))
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowded", [2, 4096])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for base in list(prints)[:4]:
        for _ in range(25):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(base)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    expected = components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), crowded=crowded)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}
