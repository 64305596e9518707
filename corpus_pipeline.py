"""A training corpus from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, tables_folder)``.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlay.llm import jobs, mixing, packing, quality, secrets, simhash
from outlay.session import settled, stored


def columns(docs: DataFrame) -> list[Column]:
    return [docs[f"`{name}`"] for name in docs.columns]


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.score(docs["text"], model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group, that with the smallest hash of id and text.

    Documents without an id, or with the same one, are so told apart by their texts.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.struct(*columns(docs)).alias("doc"))
    classes = simhash.near_duplicates(rows.select("row", F.col("doc.text").alias("text")), "row", "text")
    kept = classes.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row", "doc_id"]).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live credentials in the texts; documents stay."""
    found = secrets.find_secrets(docs, "doc_id", "text", "source")
    live = found.filter(F.exists("secrets", lambda s: s["live"])).dropDuplicates(["doc_id", "text_hash"])
    live = live.select(F.col("doc_id").alias("of"), "text_hash", F.col("secrets").alias("found"))
    same = docs["doc_id"].eqNullSafe(live["of"]) & (F.xxhash64(docs["text"]) == live["text_hash"])
    text = F.when(live["found"].isNotNull(), secrets.redacted(docs["text"], live["found"])).otherwise(docs["text"])
    changed = {"text": text, "n_chars": F.when(live["found"].isNotNull(), F.length(text).cast("long")).otherwise(docs["n_chars"])}
    return docs.join(live, same, "left").select(*(changed.get(name, column).alias(name) for name, column in zip(docs.columns, columns(docs), strict=True)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    Rows are told apart by a hash of id, text and source.  Those equal in all three
    weigh the same, so they share their copies evenly.
    """
    rows = docs.select(F.xxhash64("doc_id", "text", "source").alias("row"), F.struct(*columns(docs)).alias("doc"))
    mix = mixing.mix_sources(rows.select("row", "doc.source", "doc.text"), "row", "source", mixing.word_count(F.col("text")))
    times = stored(mix.groupBy(F.col("doc_id").alias("row")).agg(F.sum("copies").alias("times"), F.count("*").alias("equal")).filter("times > 0"), "copies")
    place = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    copies = F.floor(F.col("times") / F.col("equal")) + (place <= F.col("times") % F.col("equal")).cast("int")
    repeated = rows.join(times, "row").select("doc", copies.cast("int").alias("copies"))
    return repeated.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into token sequences of equal attention cost; the rows hold the tokens."""
    return packing.pack_documents(docs, "doc_id", "text", jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored and read again.

    The stages' results stay in the work folder; what a stage stores on its way is removed when it ends.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, folder), "corpus")
    return docs
