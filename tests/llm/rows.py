"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

WORDS = "the quick brown fox jumps over lazy dogs while seven small birds watch from a tall green tree near river".split()

COLUMNS = "doc_id bigint, text string, lang string, source string, digest string, row_mark int"


def prose(seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def document_rows() -> list[tuple]:
    texts = [prose(i, 5 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3].replace(" ", "\t\n"), texts[9] + " end", None, "", " \n", "é", "Ü ß 中文 \U0001f600", "x" * 30000]
    texts += [prose(99, 9000), "AKIA" + "Q7" * 10, "\x00a\x1fb\x85c　d'll <|endoftext|>"]
    rows = [(i, text, "en", f"src{i % 3}", "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[3], None, None, None, None), (None, "only here", None, None, None, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(document_rows() if rows is None else rows, COLUMNS).repartition(3)
