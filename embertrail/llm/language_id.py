"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of UTF-8 bytes; each filter's
largest response in a window feeds a softmax over the languages.  The network
is small enough to train in numpy on a bounded sample of labelled text and is
then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from embertrail.llm.texts import ASCII_LOWER, flat_bytes, slices, spare_name
from embertrail.sources.tables import read_table

UNKNOWN = "und"

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12

# Texts per language, at most about this many, that the network learns from.
TRAINING_TEXTS = 800
# Windows per training text.
TRAINING_WINDOWS = 2

_BATCH = 64


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows, the last filled up with zero bytes, and each window's text."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[:-1][text] + number * WINDOW_BYTES
    at = begin[:, None] + np.arange(WINDOW_BYTES)
    inside = at < offsets[1:][text][:, None]
    return np.where(inside, ASCII_LOWER[data[np.minimum(at, max(len(data) - 1, 0))]], 0), text


@dataclass
class ByteNetwork:
    """Filters over bytes, max pooling, and a softmax over ``languages``."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng = np.random.default_rng(7)
            for width in WIDTHS:
                shape = (width, 256, FILTERS)
                self.weights[f"filter{width}"] = rng.normal(0, 0.1, shape).astype(np.float32)
            shape = (FILTERS * len(WIDTHS), len(self.languages))
            self.weights["out"] = rng.normal(0, 0.1, shape).astype(np.float32)
            self.weights["bias"] = np.zeros(len(self.languages), np.float32)

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of ``width`` at each place: window, place, filter."""
        table = self.weights[f"filter{width}"]
        places = windows.shape[1] - width + 1
        total = table[0][windows[:, :places]]
        for i in range(1, width):
            total += table[i][windows[:, i : i + places]]
        return total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        pooled = np.empty((len(windows), FILTERS * len(WIDTHS)), np.float32)
        for at in range(0, len(windows), _BATCH):
            part = windows[at : at + _BATCH]
            maxima = [self.responses(part, width).max(axis=1) for width in WIDTHS]
            pooled[at : at + _BATCH] = np.concatenate(maxima, axis=1)
        return self.probabilities(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        best, maxima = [], []
        for width in WIDTHS:
            found = self.responses(windows, width)
            best.append(found.argmax(axis=1))
            maxima.append(found.max(axis=1))
        pooled = np.concatenate(maxima, axis=1)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        grads = {"out": np.maximum(pooled, 0).T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            grad = np.zeros_like(self.weights[f"filter{width}"])
            share = back[:, k * FILTERS : (k + 1) * FILTERS]
            for i in range(width):
                np.add.at(grad[i], (windows[rows, best[k] + i], np.arange(FILTERS)), share)
            grads[f"filter{width}"] = grad
        return grads


def fit(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01) -> ByteNetwork:
    """Train a network by Adam on windows of labelled texts, whole and shortened ones."""
    rng = np.random.default_rng(11)
    names = sorted(set(languages))
    network = ByteNetwork(names)
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    windows, text = _windows(data, offsets)
    chosen = rng.permutation(len(windows))
    order = np.argsort(text[chosen], kind="stable")
    place = np.arange(len(order)) - np.searchsorted(text[chosen][order], text[chosen][order])
    kept = chosen[order[place < TRAINING_WINDOWS]]
    windows, labels = windows[kept], np.searchsorted(names, languages)[text[kept]]
    # Short texts must be told apart too: a copy of each window keeps only its first bytes.
    short = windows.copy()
    short[np.arange(WINDOW_BYTES) >= rng.integers(12, 120, len(short))[:, None]] = 0
    windows, labels = np.concatenate([windows, short]), np.concatenate([labels, labels])
    # Languages count alike however many windows they have.
    weight = 1 / np.maximum(np.bincount(labels, minlength=len(names)), 1)
    chance = weight[labels] / weight[labels].sum()
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, epochs * len(windows) // _BATCH + 1):
        rows = rng.choice(len(windows), _BATCH, p=chance)
        pace = rate / (1 + 4 * step * _BATCH / (epochs * len(windows)))
        for k, grad in network.gradients(windows[rows], labels[rows]).items():
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.001 * (grad * grad - square[k])
            fit_mean, fit_square = mean[k] / (1 - 0.9**step), square[k] / (1 - 0.999**step)
            network.weights[k] -= (pace * fit_mean / (np.sqrt(fit_square) + 1e-8)).astype(np.float32)
    return network


def training_texts(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> tuple[list[str], list[str]]:
    """About ``per_language`` passages of each lang: texts and places chosen by hash, 8 windows long."""
    counts = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(per_language)) / F.col("count"))
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    spare = F.greatest(F.lit(1), F.length("text") - 8 * WINDOW_BYTES)
    begin = (1 + F.pmod(F.xxhash64("text", "doc_id"), spare)).cast("int")
    rows = (
        labelled.join(F.broadcast(counts), "lang")
        .where(lot < share)
        .select("lang", F.substring("text", begin, F.lit(8 * WINDOW_BYTES)).alias("text"))
        .toArrow()
    )
    order = np.lexsort([rows["text"].to_pylist(), rows["lang"].to_pylist()]) if rows.num_rows else []
    rows = rows.take(pa.array(order, pa.int64()))
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def train(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> ByteNetwork:
    """Learn from the rows of ``labelled`` (doc_id, text, lang) with a text and a lang."""
    texts, languages = training_texts(labelled.where("lang IS NOT NULL AND length(text) > 0"), per_language)
    return fit(texts, languages)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(docs: DataFrame, network: ByteNetwork, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its score to whole rows of ``docs``, under ``names``.

    The score is the mean probability over all windows of the text.  A text
    that is null or has no letter is ``und`` with score 1; so is every text,
    with score 0, if the network knows no language.  Columns of those names
    are replaced.
    """
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = [*shared.value.languages, UNKNOWN]
        for part in slices(batches):
            lettered = np.array([_has_letter(t) for t in part.column("text").to_pylist()])
            chosen = np.full(part.num_rows, len(languages) - 1)
            score = np.where(lettered, 0.0, 1.0)
            windows, text = _windows(*flat_bytes(part.column("text")))
            if len(languages) > 1 and lettered.any():
                total = np.zeros((part.num_rows, len(languages) - 1))
                here, change = np.unique(text, return_index=True)
                total[here] = np.add.reduceat(shared.value.predict(windows), change, axis=0, dtype=np.float64)
                total /= np.maximum(np.bincount(text, minlength=part.num_rows), 1)[:, None]
                chosen[lettered] = total[lettered].argmax(axis=1)
                score[lettered] = total[lettered].max(axis=1)
            found = [pa.array([languages[i] for i in chosen], pa.string()), pa.array(np.clip(score, 0, 1))]
            yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *names])

    schema = StructType([*docs.schema, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return docs.mapInArrow(scan, schema)


def usual_score(labelled: DataFrame, network: ByteNetwork, below: float = 0.002) -> float:
    """Score that all but a share ``below`` of the rightly told ``labelled`` documents reach; 0 without any.

    The network must not have learnt from these documents.
    """
    told = identify(labelled.select("doc_id", "text", "lang"), network).where("lang_pred = lang")
    return told.agg(F.percentile_approx("score", below, 10_000)).first()[0] or 0.0


def keep_known_languages(docs: DataFrame, network: ByteNetwork, least_score: float = 0.3) -> DataFrame:
    """Rows of ``docs`` in a language the network knows, told with at least ``least_score``."""
    language, score = spare_name(docs, "lang_pred"), spare_name(docs, "score")
    known = identify(docs, network, (language, score)).where(F.col(language) != UNKNOWN).where(F.col(score) >= least_score)
    return known.select(*docs.columns)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that nothing is learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the predicted language and its score, learnt from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    network = train(docs.where(~held_out(docs["doc_id"])))
    found = identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")
