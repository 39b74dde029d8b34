"""Text quality by perplexity under a Kneser-Ney model of trusted text.

Text unlike anything trusted has a high perplexity, and text that repeats
itself a low one.  Languages differ in both, so each gets its own bounds:
quantiles of the perplexity of its trusted documents.  Text that a model has
learnt looks better to it than other text as good, so no document is rated by
a model that has seen it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.llm import kneser_ney
from embertrail.llm.texts import settle
from embertrail.operators.sizing import broadcast_if_small
from embertrail.sources.tables import read_table

QUANTILES = (0.005, 0.995)

# Parts of the documents; each is rated by a model of the trusted texts in the others.
FOLDS = 2


def perplexities(docs: DataFrame, model: kneser_ney.Model) -> DataFrame:
    """Perplexity per byte of every row's whole text: doc_id, perplexity (null for null and empty texts)."""
    found = kneser_ney.log_likelihoods(docs, model.values)
    mean = F.lit(model.start) + F.col("total") / F.col("n_bytes")
    return found.select("doc_id", F.when(F.col("n_bytes") > 0, F.exp(-mean)).alias("perplexity"))


def train(trusted: DataFrame) -> kneser_ney.Model:
    """Model all of the trusted texts."""
    return kneser_ney.fit(kneser_ney.levels(kneser_ney.count_grams(trusted)), range(1, kneser_ney.ORDER + 1))


def _perplexities_of_unseen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))
    texts = docs.select("doc_id", "text")
    # Trusted documents grow with all documents, so their ids are never broadcast.
    trusted = texts.join(ids.hint("merge"), "doc_id")
    parts = (perplexities(texts.where(fold == k), train(trusted.where(fold != k))) for k in range(FOLDS))
    return settle(reduce(DataFrame.unionByName, parts), "perplexities")


def rate(docs: DataFrame, trusted: DataFrame, quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """Rate ``docs`` (doc_id, text, lang) by the texts of those whose doc_id is in ``trusted``.

    Returns doc_id, lang, perplexity, lowest, highest (the bounds of the
    document's language) and kept.  A language without trusted documents
    takes the bounds of all trusted documents; without any, every text is
    kept.  Null and empty texts are not kept.  Rows with the same doc_id have one
    language, the first by name.
    """
    ids = settle(trusted.select("doc_id").distinct(), "trusted")
    scored = _perplexities_of_unseen(docs, ids)
    langs = docs.groupBy(F.col("doc_id").alias("lang_id")).agg(F.min("lang").alias("lang"))
    rated = scored.join(langs, scored["doc_id"].eqNullSafe(langs["lang_id"])).drop("lang_id")
    bounds = F.percentile_approx("perplexity", list(quantiles), 100_000).alias("bounds")
    known = rated.join(ids, "doc_id", "left_semi")
    own = known.groupBy("lang").agg(bounds)
    every = known.agg(bounds).first()["bounds"] or [0.0, float("inf")]
    limits = F.coalesce("bounds", F.array(*(F.lit(float(x)) for x in every)))
    kept = F.col("perplexity").between(limits[0], limits[1])
    return rated.join(broadcast_if_small(settle(own, "language-bounds")), "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        limits[0].alias("lowest"),
        limits[1].alias("highest"),
        F.coalesce(kept, F.lit(False)).alias("kept"),
    )


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its perplexity and whether its language's trusted documents have the like."""
    labels = read_table(spark, tables_dir, "labels")
    return rate(read_table(spark, tables_dir, "documents"), labels.where("quality = 1 AND toxic = 0"))
