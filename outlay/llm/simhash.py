"""SimHash near-duplicates through an index on fingerprint bytes and their positions.

Fingerprints that differ in at most d bits differ in at most d of their 8
bytes, so they share at least 8 - d bytes in the same positions.  The index
lists every fingerprint under each choice of so many positional bytes.  For each
pair that meets there the shared positional bytes are tallied, pairs below the
guaranteed number go, and the rest is verified bit by bit.  Fingerprints that
meet differ in d bytes at most, which bounds how many share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from outlay.operators.components import smallest_reachable
from outlay.session import stored

#: Bytes of text split into words at once, which bounds the memory one long text takes.
PIECE = 1 << 20
BLANKS = b" \t\n\r\x0b\x0c"


def near_duplicates(documents: DataFrame, key: str, text: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (a signed 64-bit number) and ``component_id``.

    ``component_id`` is the smallest key that links between fingerprints differing
    in at most ``max_bits`` (up to 7) bits lead to.  Equal fingerprints are linked once, not
    pair by pair.  Null, empty and blank texts have the fingerprint 0.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    prints = documents.select(documents[f"`{key}`"].alias("doc_id"), fingerprint(documents[f"`{text}`"], shingle_words).alias("fingerprint"))
    prints = stored(prints, "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    components = smallest_reachable(links(distinct, max_bits), "one", "other")
    classes = distinct.join(components, distinct["first_id"] == components["id"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, prints["fingerprint"] == classes["print"], "left").select("doc_id", "fingerprint", "component_id")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of first ids (``one``, ``other``) whose fingerprints differ in at most ``max_bits`` bits."""
    masks = [sum(255 << 8 * place for place in places) for places in combinations(range(8), 8 - max_bits)]
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed(mask))) for mask in masks))
    index = distinct.select("first_id", "fingerprint", F.posexplode(keys).alias("places", "bytes"))
    a, b = index.alias("a"), index.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    shared = reduce(Column.__add__, (F.when(apart.bitwiseAND(F.lit(signed(255 << 8 * i))) == 0, 1).otherwise(0) for i in range(8)))
    # The index has many rows for each fingerprint, far more than the size of the stored table lets the planner expect.
    met = a.join(b.hint("merge"), (F.col("a.places") == F.col("b.places")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.fingerprint") < F.col("b.fingerprint")))
    close = met.filter((shared >= 8 - max_bits) & (F.bit_count(apart) <= max_bits))
    return close.select(F.col("a.first_id").alias("one"), F.col("b.first_id").alias("other")).distinct()


def signed(bits: int) -> int:
    """A 64-bit pattern as the signed number that Spark's long holds."""
    return bits - (bits >> 63 << 64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([majority(text, shingle_words) for text in texts], dtype="int64")

    return simhash(text)


def majority(text: str | None, size: int) -> int:
    """Each bit set in over half of the shingles' XXH64 hashes (seed 42); repeated shingles count each time."""
    counts, total = np.zeros(64, np.int64), 0
    for shingles in shingle_runs((text or "").encode("utf-8", "surrogatepass").lower(), size):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total).view(np.int64)[0]) if total else 0


def shingle_runs(data: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """The shingles of the whole text; pieces end at blanks and overlap, so none is lost."""
    start, words, whole = 0, [], True
    while start < len(data):
        end = start + PIECE
        while end < len(data) and data[end] not in BLANKS:
            end += 1
        words += data[start:end].split()
        start = end
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
            words, whole = words[len(words) - size + 1 :], False
    if whole and words:
        yield iter([b" ".join(words)])
