"""Toxicity scores from two class-conditional Kneser-Ney models.

One model learns from toxic texts and one from ordinary texts; both back off
to counts that they share, so an expression too rare to tell the classes
apart says little.  A text's score comes from the difference between its two
log-likelihoods per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.llm import kneser_ney
from embertrail.llm.texts import settle
from embertrail.sources.tables import read_table

# Grams up to this size are counted over both classes together.
SHARED_SIZE = 2

# Labelled texts, about, that the score's scale is fitted on; they are not counted in the models.
SCALING_TEXTS = 10_000

TOXIC_FROM = 0.3


@dataclass
class ToxicityModel:
    """Differences between the two models by gram, and how they map to a score."""

    values: DataFrame
    slope: float
    shift: float


def fit_scale(difference: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from difference per byte to the chance of label 1."""
    spread = difference.std() or 1.0
    x = np.stack([np.clip(difference / spread, -3, 3), np.ones(len(difference))], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - chance) - 1e-3 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0] / spread), float(weights[1])


def train(labelled: DataFrame, scaling_texts: int = SCALING_TEXTS) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1); rows without a label or text are left out."""
    labelled = labelled.where("toxic IN (0, 1) AND length(text) > 0").select("doc_id", "text", "toxic")
    share = min(0.2, scaling_texts / max(1, labelled.count()))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    counts = settle(kneser_ney.count_grams(labelled.where(~lot), group="toxic"), "class-counts")
    pooled = kneser_ney.levels(counts.groupBy("gram").agg(F.sum("n").alias("n")))
    shared = kneser_ney.fit(pooled, range(1, SHARED_SIZE + 1))
    sizes = range(SHARED_SIZE + 1, kneser_ney.ORDER + 1)
    toxic, ordinary = (
        kneser_ney.fit(kneser_ney.levels(counts.where(F.col("toxic") == label)), sizes, shared).values
        for label in (1, 0)
    )
    less = ordinary.select("key", (-F.col("as_gram")).alias("as_gram"), (-F.col("as_history")).alias("as_history"))
    values = settle(kneser_ney.add_up(toxic.unionByName(less)), "class-differences")
    held = kneser_ney.log_likelihoods(labelled.where(lot), values).join(labelled.select("doc_id", "toxic"), "doc_id")
    seen = held.select((F.col("total") / F.col("n_bytes")).alias("difference"), "toxic").toArrow()
    if seen.num_rows == 0:
        return ToxicityModel(values, 1.0, 0.0)
    return ToxicityModel(values, *fit_scale(seen["difference"].to_numpy(), seen["toxic"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and score (0 to 1; higher is likelier toxic), one row per row of ``docs``.

    Null and empty texts score 0.
    """
    found = kneser_ney.log_likelihoods(docs, model.values)
    power = F.lit(model.slope) * F.col("total") / F.col("n_bytes") + F.lit(model.shift)
    return found.select("doc_id", F.when(F.col("n_bytes") > 0, 1 / (1 + F.exp(-power))).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: a toxicity score, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    # Labels grow with the documents, so they are never broadcast.
    model = train(docs.join(labels.where(~held_out(labels["doc_id"])).hint("merge"), "doc_id"))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
