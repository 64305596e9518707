"""Corpus jobs: each takes ``(spark, tables_folder)`` and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm import importance, language_id, license_scan, mixing, packing, quality, secrets, simhash, toxicity, vector_search
from outlay.session import stored

#: Labelled documents a classifier is fitted on at most.
TRAINING_ROWS = 4000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: Column) -> Column:
    """A third of the documents, by checksum of the key, whose labels serve only to measure classifiers."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector, against all vectors."""
    vectors = table(spark, folder, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(vectors, "vec_id", "vector", F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with the passage and its coverage."""
    return license_scan.find_licenses(table(spark, folder, "documents"), "doc_id", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048, one row per piece with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), "doc_id", "text", tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.SubwordClassifier:
    usable = labels.filter(~held_out(F.col("doc_id")))
    return quality.train(quality.labelled_sample(documents, usable, "doc_id", "text", "quality", TRAINING_ROWS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text."""
    documents = table(spark, folder, "documents")
    model = quality_model(documents, table(spark, folder, "labels"))
    return predictions(documents, quality.score(F.col("text"), model), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    usable, known = documents.filter(~held_out(F.col("doc_id"))), labels.filter(~held_out(F.col("doc_id")))
    toxic, general, prior = toxicity.training_features(usable, known, "doc_id", "text", "toxic", TRAINING_ROWS)
    model = toxicity.train(toxic, general, prior)
    margins = stored(documents.select("doc_id", toxicity.margin(F.col("text"), model).alias("margin")), "toxicity")
    decision = toxicity.decision_point(margins.filter(~held_out(F.col("doc_id"))), "margin", prior)
    return predictions(margins, toxicity.score(F.col("margin"), decision), toxicity.THRESHOLD)


def predictions(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document its near-duplicate links lead to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document so that sources reach their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"), "doc_id", "source", mixing.word_count(F.col("text")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, all spans, and how many are live."""
    found = secrets.find_secrets(table(spark, folder, "documents"), "doc_id", "text", "source")
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_PATTERNS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in secrets.BASE_PATTERNS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents, by checksum of the key, serves only to measure it."""
    documents = table(spark, folder, "documents")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = language_id.train(language_id.labelled_passages(documents.filter(~apart), "doc_id", "text", "lang"))
    found = documents.select("doc_id", apart.alias("held_out"), language_id.identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.probability").alias("score"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts."""
    return importance.importance_sample(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "text")
