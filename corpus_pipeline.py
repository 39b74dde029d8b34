"""Prepare a corpus: keep known languages, drop copies and benchmark passages, encode and decode.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame.  Every stage but the last returns
whole rows of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from embertrail.llm import byte_bpe, decontaminate, exact_dedup, language_id, simhash
from embertrail.llm.texts import settle
from embertrail.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language that the labelled ones teach; a fifth of them sets the least score."""
    tried = language_id.held_out(docs["doc_id"])
    network = language_id.train(docs.where(~tried))
    return language_id.keep_known_languages(docs, network, language_id.usual_score(docs.where(tried), network))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.new_index(spark))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents left and decode them again: doc_id, token ids and the bytes they stand for."""
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", one_of_equal_texts),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading what each one keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
