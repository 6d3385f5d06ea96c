"""Held-out accuracy of the classifiers, and the pipeline's decisions."""

import numpy as np
import pytest

import corpus_pipeline
from scorestream.llm import language, queries, toxicity
from tests.llm.test_text_operators import documents

# Made-up words that stand for insults and for two languages.
BAD, PLAIN = ["vrokking", "zarnful", "gruddish"], ["the", "river", "house", "green", "walks", "slowly", "toward", "morning"]
OTHER = ["der", "fluss", "grün", "läuft", "langsam", "zum", "morgen", "häuser"]


def sentences(words, n, seed, extra=()):
    rng = np.random.default_rng(seed)
    return [" ".join([*rng.choice(words, 12), *(rng.choice(extra, 2) if len(extra) else [])]) for _ in range(n)]


def test_toxicity_on_unseen_texts(spark):
    data = [(i, t, int(i >= 60)) for i, t in enumerate(sentences(PLAIN, 60, 1) + sentences(PLAIN, 60, 2, BAD))]
    labelled = spark.createDataFrame([*data, (500, None, None), (501, None, 0)], "doc_id long, text string, toxic int")
    labels = labelled.select("doc_id", "toxic").union(spark.createDataFrame([(999, 1)], "doc_id long, toxic int"))
    weights = toxicity.train_toxicity(labelled.withColumn("toxic", 1 - labelled.toxic), labels)
    new = sentences(PLAIN, 20, 3) + sentences(PLAIN, 20, 4, BAD) + [None, ""]
    kept = toxicity.without_toxic(documents(spark, new), weights)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 40, 41]
    assert toxicity.toxicity_scores(documents(spark, []), weights).count() == 0


def test_languages_of_unseen_texts(spark):
    data = [(i, t, "en" if i < 40 else "de") for i, t in enumerate(sentences(PLAIN, 40, 1) + sentences(OTHER, 40, 2))]
    network = language.train_language_network(spark.createDataFrame([*data, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"), steps=150)
    new = sentences(PLAIN, 10, 3) + sentences(OTHER, 10, 4) + [None, "", "12 34! 5² ½ ①"]
    got = language.languages(documents(spark, new), network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en"] * 10 + ["de"] * 10 + ["und"] * 3


def test_every_position_of_a_text_has_a_label():
    network = language.ByteNetwork(["a", "b"], hidden=4)
    texts = ["", "One 2, three!", "ß" * 500 + " end", "x" * language.WINDOW]
    for text, pooled in zip(texts, network.text_scores(texts)):
        data, expected = text.lower().encode(), np.zeros(2)
        for at in range(0, len(data), language.WINDOW):
            part = data[at : at + language.WINDOW]
            row = np.frombuffer(part.ljust(language.WINDOW, b"\0"), dtype=np.uint8)
            chances, *_ = network.positions(row[None])
            expected += np.log(chances[: len(part), 0]).sum(axis=0)
        assert pooled == pytest.approx(expected, rel=1e-4)


def test_the_network_learns_by_its_true_slopes():
    network = language.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {n: w.astype(np.float64) for n, w in network.weights.items()}
    table, lengths, target = np.array([[5, 6, 7], [8, 5, 0]], dtype=np.uint8), np.array([3, 2]), np.array([0, 1])
    _, slopes = network.slopes(table, lengths, target)
    for name, place in (("gates", (0, 1, 1, 2)), ("gates", (1, 0, 2, 0)), ("state", (1, 2, 0)), ("input", (0, 1, 5, 2)), ("input", (1, 2, 8, 0)), ("out", (1, 1, 1)), ("bias", (0,))):
        losses = []
        for step in (1e-2, -2e-2):
            network.weights[name][place] += step
            losses.append(network.slopes(table, lengths, target)[0])
        network.weights[name][place] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slopes[name][place], abs=1e-3)


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count()
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    assert clean.columns == docs.columns and clean.count() == docs.count() - len(leaks)
