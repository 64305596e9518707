"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by hashed word n-grams.  How much more common a bucket is in
the target than in the corpus gives its gain; a document's weight is the mean
gain of its n-grams.  Gumbel noise from a hash of the key turns the highest
scores into a random draw that prefers heavy documents and can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.mixing import numbered
from outlay.session import stored

#: What separates words: ASCII characters that are neither digits nor lower-case letters.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngram_pattern(words: int) -> regex.Pattern:
    """Runs of so many words between single spaces; looking around keeps them from starting or ending inside a word."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def ngram_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every n-gram of the whole text, repeats included, and its number of words."""
    spaced = SEPARATORS.sub(b" ", (text or "").encode("utf-8", "surrogatepass").lower()).strip(b" ")
    found = [crc32(ngram[0]) % buckets for pattern in patterns for ngram in pattern.finditer(spaced, overlapped=True)]
    return np.array(found, np.uint32), spaced.count(b" ") + 1 if spaced else 0


def hashed_ngrams(documents: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """Each row's ``doc_id``, ``n_words`` and n-gram ``buckets`` (packed 32-bit numbers)."""
    patterns = [ngram_pattern(words) for words in range(1, longest + 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [ngram_buckets(body.as_py(), patterns, buckets) for body in part.column(1)]
                packed = pa.array([own.tobytes() for own, _ in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([words for _, words in found], pa.int64()), packed], ["doc_id", "n_words", "buckets"])

    kept = documents.select(documents[f"`{key}`"].alias("doc_id"), documents[f"`{text}`"].cast("string").alias("text"))
    return kept.mapInArrow(scan, f"doc_id {dict(kept.dtypes)['doc_id']}, n_words long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task sends its totals only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                totals += np.bincount(np.frombuffer(own.as_py(), np.uint32), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "times"])

    sums = hashed.select("buckets").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # One row per bucket.
        out[row.bucket] = row.times
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its smoothed shares in target and corpus, in thousandths, rounded down."""
    size = len(corpus)
    corpus_size, target_size = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([floor(1000 * log((t + 1) * corpus_size / ((s + 1) * target_size))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each row's ``n_features`` and ``weight``, the mean gain of its n-grams rounded down (0 without any)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(packed.as_py(), np.uint32) for packed in batch.column(2)]
            weights = [int(gains[found].sum()) // len(found) if len(found) else 0 for found in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(found) for found in own], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return hashed.mapInArrow(weigh, f"doc_id {dict(hashed.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the first 32 bits of a hash of seed and key."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((bits + 0.5) / float(1 << 32))))


def importance_sample(
    documents: DataFrame,
    key: str,
    text: str,
    target: DataFrame,
    target_text: str,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Score every document by likeness to ``target`` and draw ``percent`` of those with ``least_words`` words or more.

    Returns one row per input row: ``doc_id``, ``n_features`` (n-grams of 1 to ``longest`` words), ``weight``, ``score``, ``rank``
    (1 for the highest score, ties to the smaller key; null if not drawn) and ``n_words``.
    Words are lower-cased in ASCII only and end at ASCII white space and punctuation.
    Null and empty texts have no n-grams and are never drawn.  An empty target or
    corpus leaves every gain to smoothing; no documents give no rows.
    """
    hashed = stored(hashed_ngrams(documents, key, text, longest, buckets), "ngrams")
    wanted = hashed_ngrams(target, target_text, target_text, longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    scored = stored(weighed(hashed, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = numbered(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")]).withColumn("rank", F.when(F.col("number") < drawn, F.col("number") + 1))
    results = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    rest = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(results).union(rest.select(results))
