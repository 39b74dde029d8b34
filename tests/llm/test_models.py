"""Trained models: held-out accuracy, and probabilities that add up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from embertrail.llm import kneser_ney, language_id, quality, toxicity
from embertrail.llm.texts import flat_bytes
from tests.llm.rows import document_rows, documents, prose


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 40")
    right = found.where("held_out").join(labels.select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_a_language_never_learnt_is_mostly_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 200")
    unlabelled = docs.withColumn("lang", F.expr("nullif(lang, 'de')"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, sf001).select("doc_id", "lang")
    share = {lang is None: n for lang, n in kept.groupBy(F.expr("nvl2(lang, 'known', NULL)")).count().collect()}
    german = docs.where("lang = 'de'").count()
    assert share.get(True, 0) < 0.5 * german and share[False] > 0.98 * (docs.count() - german)


def test_odd_texts_have_a_language(spark):
    network = language_id.fit(["the cat and the dog"] * 20 + ["der Hund und die Katze"] * 20, ["en"] * 20 + ["de"] * 20)
    found = {r.doc_id: r for r in language_id.identify(documents(spark).where("doc_id IS NOT NULL"), network).collect()}
    for row in document_rows():
        if row[0] is not None:
            lettered = any(c.isalpha() for c in row[1] or "")
            assert (found[row[0]].lang_pred == "und") == (not lettered) and 0 <= found[row[0]].score <= 1
    assert language_id.identify(documents(spark), language_id.ByteNetwork([])).where("lang_pred != 'und'").count() == 0
    assert language_id.keep_known_languages(documents(spark, []), network).count() == 0


def test_toxicity_of_held_out_documents(spark):
    # Insults made up for the test, in one document of four.
    rows = []
    for row in range(400):
        words = np.random.default_rng(row).choice("calm river stone bread window green walk seven table".split(), 40).tolist()
        if row % 4 == 0:
            words[5::9] = ["grobnik"] * len(words[5::9])
        rows.append((row, " ".join(words), int(row % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] == scores[1001] == 0


def test_probabilities_add_up_and_shards_do_not_matter(spark):
    texts = documents(spark).where("length(text) < 2000")
    model = quality.train(texts)
    chances = model.top.withColumn("history", F.shiftrightunsigned("gram", 8)).groupBy("history").agg(F.sum("p").alias("p"))
    assert chances.agg(F.max("p")).first()[0] <= 1 + 1e-9
    one = {r.doc_id: r for r in kneser_ney.log_likelihoods(texts.where("doc_id IS NOT NULL").distinct(), model.values).collect()}
    some = kneser_ney.log_likelihoods(texts.where("doc_id IS NOT NULL").distinct(), model.values, shard_grams=700)
    for row in some.collect():
        assert row.total == pytest.approx(one[row.doc_id].total, rel=1e-4, abs=1e-3)
    # The sum over values is the log-likelihood by the interpolated probabilities.
    chance = {r.gram: r.p for r in model.top.collect()}
    text = document_rows()[2][1]
    grams = kneser_ney.byte_grams(*flat_bytes(pa.array([text])), kneser_ney.ORDER)
    expected = sum(np.log(chance[int(g)]) for g in grams)
    assert model.start * len(text) + one[2].total == pytest.approx(expected, rel=1e-3)


def test_quality_rejects_noise(spark):
    # Noise made up for the test.
    noise = "".join(chr(33 + i * 7919 % 90) for i in range(400))
    docs = documents(spark, [*document_rows()[:12], (50, noise, "en", "s", "", 0), (51, None, "en", "s", "", 0)])
    found = {r.doc_id: r for r in quality.rate(docs, docs.where("doc_id < 12").select("doc_id")).collect()}
    assert not found[50].kept and not found[51].kept and found[51].perplexity is None
    assert sum(found[i].kept for i in range(12)) >= 10


def test_trusted_texts_are_rated_like_others_as_good(spark):
    rows = [(i, prose(i, 60), "en", "s", "", 0) for i in range(300)]
    rows += [(7, prose(7, 60), "fr", "s", "", 0)]
    docs = documents(spark, rows)
    found = quality.rate(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    kept = {r.doc_id % 2: r.share for r in found.groupBy("doc_id").agg(F.avg(F.col("kept").cast("int")).alias("share")).groupBy(
        (F.col("doc_id") % 2).alias("doc_id")).agg(F.avg("share").alias("share")).collect()}
    assert found.count() == len(rows) and kept[0] > 0.95 and kept[1] > 0.9


def test_columns_named_like_the_prediction_survive(spark):
    docs = documents(spark).select("*", F.lit(7).alias("score"), F.lit("own").alias("lang_pred"))
    network = language_id.train(docs.where("length(text) > 30"))
    kept = language_id.keep_known_languages(docs, network, 0.0)
    assert kept.columns == docs.columns and {(r.score, r.lang_pred) for r in kept.collect()} == {(7, "own")}
