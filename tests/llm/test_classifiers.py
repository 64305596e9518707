import random

import numpy as np
from pyspark.sql import functions as F

from outlay.llm import language_id, quality, text_features, toxicity

SYLLABLES = "ba ke lo mi nu ra se to vi za".split()


def text(draw, words, spice=()):
    made = ["".join(draw.choices(SYLLABLES, k=3)) for _ in range(words)]
    for _ in range(max(1, words // 12) if spice else 0):
        made[draw.randrange(words)] = draw.choice(spice)
    return " ".join(made)


def test_features_cover_the_whole_text(monkeypatch):
    whole = text_features.counted("one two two", 16)
    assert whole[1].sum() == 3 + 2 + 3 * 3 + 3 * 2 + 3 * 1  # words, pairs, and n-grams of three to five characters
    assert len(text_features.counted("", 16)[0]) == len(text_features.counted(" \n", 16)[0]) == 0
    assert len(text_features.counted(None, 16)[0]) == 0


def test_quality_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, 60) if i % 2 else " ".join(w + "$$$" for w in text(draw, 60).split())) for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, 1), (7, None)], "doc_id long, quality int")
    model = quality.train(quality.labelled_sample(documents, labels, "doc_id", "text", "quality", 150))
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300)]) >= 0.98
    assert scores[900] == scores[901] == model.prior


def test_quality_without_labels():
    assert quality.train([]).probability("anything") == 0.5


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    draw = random.Random(2)
    # Made-up words stand in for insults.
    bad = ["grobnik", "fushwat", "plokzig"]
    rows = [(i, text(draw, 80, bad if i % 8 == 0 else ())) for i in range(1600)]
    documents = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1000)], "doc_id long, toxic int")
    toxic, general, prior = toxicity.training_features(documents.filter("doc_id < 1000"), labels, "doc_id", "text", "toxic", 900)
    margins = documents.select("doc_id", toxicity.margin(F.col("text"), toxicity.train(toxic, general, prior)).alias("margin"))
    decision = toxicity.decision_point(margins.filter("doc_id < 1000"), "margin", prior)
    scores = {r.doc_id: r.s for r in margins.select("doc_id", toxicity.score(F.col("margin"), decision).alias("s")).collect()}
    found = [i for i in range(1000, 1600) if scores[i] >= toxicity.THRESHOLD]
    toxic = [i for i in range(1000, 1600) if i % 8 == 0]
    assert len(set(found) & set(toxic)) >= 0.9 * len(toxic)
    assert len(set(found) - set(toxic)) <= 0.02 * 525
    assert scores[5000] == scores[5001] < 0.5


def test_decision_point_lies_in_the_valley(spark):
    margins = [3.0 + i / 100 for i in range(95)] + [-2.0 + i / 1000 for i in range(900)] + [0.5] * 5
    frame = spark.createDataFrame([(m,) for m in margins], "m double")
    assert 0.6 < toxicity.decision_point(frame, "m", 0.1) <= 3.0
    assert toxicity.decision_point(frame.limit(0), "m", 0.1) == 0.0
    assert toxicity.train([], [], 0.0).margin("any text") == -4.0


def test_features_survive_packing():
    for text in ("", "one Two, two!", "word " * 5000 + "é𝒳"):
        found, times = toxicity.features(text)
        again = toxicity.unpacked(toxicity.packed(found, times))
        assert again[0].tolist() == found.tolist() and again[1].tolist() == times.tolist()


def test_clean_risk_never_falls_below_zero():
    toxic, general = np.full(4, 5.0), np.full(4, -5.0)
    assert (toxicity.risk_slopes(toxic, general, 0.5)[4:] < 0).all()
    assert (toxicity.risk_slopes(-toxic, general + 9, 0.5)[4:] > 0).all()


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    # Invented languages, told apart by their syllables.
    tongues = {"aa": "ba ke lo mi".split(), "bb": "stra öng pfu ich".split(), "cc": "нра зве ощу ки".split()}

    def line(language):
        return " ".join("".join(draw.choices(tongues[language], k=3)) for _ in range(draw.randrange(2, 60)))

    rows = [(i, line(language), language) for i in range(200) for language in tongues]
    odd = [(1, None, "aa"), (2, "", "aa"), (3, "1234 !?", None), (None, line("aa"), "aa"), (4, line("bb") * 3000, None)]
    documents = spark.createDataFrame([*rows[:450], *odd], "id long, body string, lang string")
    network = language_id.train(language_id.labelled_passages(documents.withColumn("id", F.col("id") + F.crc32("body")), "id", "body", "lang", 150))
    shown = spark.createDataFrame([*rows[450:], *odd], "id long, body string, lang string")
    found = shown.select("id", "body", "lang", language_id.identify(F.col("body"), network).alias("found")).collect()
    assert np.mean([r.found.language == r.lang for r in found[:150]]) >= 0.98
    assert [r.found.language for r in found[150:]] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.found.probability <= 1 for r in found) and found[150].found.probability == 0


def test_language_without_labels():
    assert language_id.train([]).predict(["some text", None]) == (["und", "und"], [0, 0])


def test_windows_hold_the_whole_text():
    texts = ["é" * 1000, "x", None, "?", "long " * 9000]
    read = {}
    for owners, windows, lengths in language_id.batched_windows(texts):
        assert len(windows) <= language_id.BATCH
        for owner, window, length in zip(owners, windows, lengths, strict=True):
            read[owner] = read.get(owner, b"") + window[:length].tobytes()
    assert read == {0: texts[0].encode(), 1: b"x", 4: texts[4].encode()}


def test_gradients_equal_differences():
    draw = np.random.default_rng(5)
    network = language_id.train([("abc", "a"), ("xyz", "b")], filters=2, epochs=0)
    for weight in (*network.filters, network.output, network.offsets):
        weight[...] = draw.normal(size=weight.shape)
    windows, labels = draw.integers(0, 256, (3, 20)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(3), labels]).mean()

    for weight, slope in zip([*network.filters, network.output, network.offsets], language_id.gradients(network, windows, labels), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = loss(), 1e-2
        weight[place] += step
        assert abs((loss() - before) / step - slope[place]) < 0.05 * abs(slope[place]) + 1e-3


def test_quality_sample_carries_features_not_texts(spark):
    documents = spark.createDataFrame([(1, "word " * 50_000), (2, None), (3, "other words"), (3, "other words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    sample = quality.labelled_sample(documents, labels, "doc_id", "text", "quality", 10)
    assert [label for *_, label in sample] == [1, 0, 0]
    for (found, times, _), text in zip(sample, ["word " * 50_000, None, "other words"], strict=True):
        expected = text_features.counted(text, quality.BITS)
        assert found.tolist() == expected[0].tolist() and times.tolist() == expected[1].tolist()
    assert len(sample[0][0]) < 20
