import random
from collections import Counter

import numpy as np

import corpus_pipeline
from outlay.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_packed_corpus_holds_its_tokens(spark):
    from tokenizers import Tokenizer

    texts = ["Some words to pack.", "", "more words " * 1500]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.token_ids, np.uint32) for r in own]).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_overlapping_credentials_are_removed_whole(spark):
    # Invented credentials.
    long, path = "myServiceProductionV2DatabaseUser_password=hunter2", "a/Long/path0/to/some/place/of/files/token=abcdefg1"
    vendor = "ghp_" + "a1B2" * 5
    texts = [f"𝒳 {long} end", f"see {path}, {path}", f"{vendor} and x{vendor} stay out", "nothing here", None]
    docs = spark.createDataFrame([(i, t, "en", "a", t and len(t)) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    mark = "[removed credential]"
    assert [rows[i].text for i in range(5)] == [f"𝒳 {mark} end", f"see {mark}, {mark}", f"{mark} and x{mark} stay out", "nothing here", None]
    assert rows[0].n_chars == len(rows[0].text)


def test_mix_reaches_targets_without_ids(spark):
    sources = ["a"] * 300 + ["b"] * 300
    texts = ["the same text" if i % 3 == 0 else f"text number {i}" for i in range(600)]
    docs = spark.createDataFrame([(None, t, "en", s, len(t)) for t, s in zip(texts, sources, strict=True)], SCHEMA)
    words = Counter()
    for row in corpus_pipeline.mix_sources(spark, docs, "").collect():
        words[row.source] += len(row.text.split())
    assert abs(words["a"] - 600) <= 6 and abs(words["b"] - 1200) <= 6


def test_rejected_documents_go(spark, tmp_path):
    draw = random.Random(3)
    good = [" ".join(draw.choices("the cat sat on a warm mat and slept well".split(), k=40)) for _ in range(120)]
    texts = [text if i % 2 else text.replace(" ", "$$$ ") for i, text in enumerate(good)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(1, 120, 2))


def test_one_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base, base.upper(), "another text of its own", None, "", base, "another text of its own"]
    ids = [0, 1, 2, 3, 4, 5, None, None]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text or "").lower() for r in kept) == ["", "another text of its own", base]


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
