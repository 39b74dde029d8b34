"""The best documents for each item of a query set, ranked by the words they share.

Documents are indexed in blocks: for each query term, which documents of the
block hold it and how often.  Each block is searched for every item.  The
item's short lists are added up first, term by term.  Their sums then take
part as one more list, with bounds of its own, when the long lists are read
document by document, and stretches of documents whose bounds cannot reach the
best scores so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertrail.llm.decontaminate import Words
from embertrail.llm.texts import settle, slices
from embertrail.sources.tables import read_table

TOP = 10

# Text bytes of the items that are searched for together, and sent to every task.
QUERY_BYTES = 8 << 20

# Text bytes of a block of documents.
BLOCK_BYTES = 64 << 20

# Documents that are read or skipped together.
STRETCH = 512

# Lists are short as long as all of them together have this many entries for each document.
SHORT_SHARE = 0.25

_INDEX = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<int>, sizes array<int>, docs array<int>, times array<int>"
)


@dataclass
class Queries:
    """Distinct terms of some items as sorted hashes; for each item, the places of its terms and how often it has them."""

    terms: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, texts: pa.Array) -> Queries:
        words = Words(texts)
        terms, place = np.unique(words.hashes, return_inverse=True)
        bounds = words.first.tolist()
        return cls(terms, [np.unique(place[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])])


def _index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each block of documents: their ids and lengths, and the entries of each term in it, by document."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def entries(part: pa.RecordBatch, wanted: np.ndarray, before: int) -> tuple[np.ndarray, ...]:
        words = Words(part.column("text"))
        place = np.minimum(np.searchsorted(wanted, words.hashes), max(len(wanted) - 1, 0))
        known = np.flatnonzero(wanted[place] == words.hashes) if len(wanted) else np.empty(0, np.int64)
        doc = np.searchsorted(words.first, known, "right") - 1
        keys, times = np.unique(place[known] * part.num_rows + doc, return_counts=True)
        return words.counts(), keys // part.num_rows, keys % part.num_rows + before, times

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, limit=BLOCK_BYTES):
            found, before = [], 0
            for part in slices([block]):
                found.append(entries(part, shared.value, before))
                before += part.num_rows
            lengths, term, doc, times = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(term, kind="stable")
            here, sizes = np.unique(term, return_counts=True)
            values = (block.column("doc_id").to_pylist(), lengths, here, sizes, doc[order], times[order])
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
            rows = [pa.array([pa.array(v, kind)], pa.list_(kind)) for v, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays(rows, ["doc_ids", "lengths", "terms", "sizes", "docs", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, _INDEX)


@dataclass
class Corpus:
    """What scoring needs to know of all documents: how many have terms, all their terms, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def read(cls, index: DataFrame, terms: int) -> Corpus:
        filled = F.size(F.filter("lengths", lambda n: n > 0))
        length = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
        total = index.agg(F.sum(filled).alias("documents"), F.sum(length).alias("length")).first()
        documents = total["documents"] or 0
        holding = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("df")).toArrow()
        df = np.zeros(terms)
        df[holding["terms"].to_numpy()] = holding["df"].to_numpy()
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
        return cls(documents, total["length"] or 0, weights)


class Best:
    """The highest scores of an item so far, with their documents; of equal scores, the smallest ids."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """A document below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort([ids, -scores])[: self.top]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Indexed documents with what each entry adds to a score, and the most that any entry of a stretch adds."""

    def __init__(self, row: dict, corpus: Corpus):
        # Documents without an id come last among equals.
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in row["doc_ids"]], np.int64)
        length = 25 + 75 * np.array(row["lengths"], np.int64) * corpus.documents // max(corpus.length, 1)
        self.docs, times = np.array(row["docs"], np.int64), np.array(row["times"], np.int64)
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * length[self.docs])
        sizes = np.array(row["sizes"], np.int64)
        self.lists = np.full(len(corpus.weights), -1)
        self.lists[np.array(row["terms"], np.int64)] = np.arange(len(sizes))
        self.stretches = np.arange(0, len(self.ids), STRETCH)
        count = len(self.stretches)
        stretch = np.repeat(np.arange(len(sizes)), sizes) * count + self.docs // STRETCH
        # Entries of list i in stretch j lie from edges[i * count + j] to the next edge.
        self.edges = np.searchsorted(stretch, np.arange(len(sizes) * count + 1))
        self.most = np.zeros(len(sizes) * count, np.int64)
        filled = np.flatnonzero(np.diff(self.edges))
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.edges[filled])
        self.most = self.most.reshape(len(sizes), count)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that belong to the ``best`` for these terms."""
        lists = self.lists[terms]
        there = (lists >= 0) & (weights > 0)
        lists, weights, count = lists[there], weights[there], len(self.stretches)
        sizes = self.edges[(lists + 1) * count] - self.edges[lists * count]
        order = np.argsort(sizes, kind="stable")
        lists, weights = lists[order], weights[order]
        short = int(np.searchsorted(np.cumsum(sizes[order]), SHORT_SHARE * len(self.ids), "right"))
        sums = np.zeros(len(self.ids), np.int64)
        for i, weight in zip(lists[:short].tolist(), weights[:short].tolist()):
            entries = slice(self.edges[i * count], self.edges[(i + 1) * count])
            sums[self.docs[entries]] += weight * self.gains[entries]
        least = best.least()
        if len(sums) > best.top:
            # Sums only grow, so the best of them bound the final scores from below.
            least = max(least, int(np.partition(sums, -best.top)[-best.top]))
        gains = weights[short:, None] * self.most[lists[short:]]
        bounds = np.maximum.reduceat(sums, self.stretches) + gains.sum(axis=0)
        for stretch in np.flatnonzero(bounds >= least).tolist():
            if bounds[stretch] < least:
                continue
            begin = stretch * STRETCH
            scores = sums[begin : begin + STRETCH].copy()
            rest = int(gains[:, stretch].sum())
            for at in np.argsort(-gains[:, stretch], kind="stable").tolist():
                if int(scores.max()) + rest < least:
                    break
                i = int(lists[short + at]) * count + stretch
                entries = slice(self.edges[i], self.edges[i + 1])
                scores[self.docs[entries] - begin] += weights[short + at] * self.gains[entries]
                rest -= int(gains[at, stretch])
            good = np.flatnonzero(scores >= least)
            if len(good):
                best.add(scores[good], self.ids[begin + good])
                least = max(least, best.least())


def _search(index: DataFrame, queries: Queries, corpus: Corpus, top: int) -> DataFrame:
    """The best documents that each task finds for each item: query, doc_id, score."""
    shared = index.sparkSession.sparkContext.broadcast((queries, corpus))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best = [Best(top) for _ in queries.items]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], corpus)
                for (terms, times), found in zip(queries.items, best):
                    block.search(terms, times * corpus.weights[terms], found)
        ids = np.concatenate([np.empty(0, np.int64), *(found.ids for found in best)])
        columns = [
            pa.array(np.repeat(np.arange(len(best)), [len(found.ids) for found in best])),
            pa.array(ids, mask=ids == np.iinfo(np.int64).max),
            pa.array(np.concatenate([np.empty(0, np.int64), *(found.scores for found in best)])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.mapInArrow(scan, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Rank ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, at most ``top`` rows for
    each item; of equal scores the smallest doc_id comes first, null last.
    Terms are runs of digits, ASCII letters in lower case and other
    characters, told apart by 64-bit hashes.  Null and empty texts have none.
    Repeated rows are items and documents of their own.  Items are taken in
    blocks of bounded size, and the documents are read once for each block.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).select("item_id", "text").toArrow()
        queries = Queries.read(part["text"].combine_chunks())
        index = settle(_index(docs, queries.terms), "term-index")
        ranked = _search(index, queries, Corpus.read(index, len(queries.terms)), top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = part.select(["item_id"]).append_column("query", pa.array(range(part.num_rows), pa.int64()))
        named = ranked.join(F.broadcast(spark.createDataFrame(names)), "query").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    return found


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
