"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed with a rolling hash; of every
``window`` neighbouring hashes the smallest is kept, the rightmost of equal
ones.  Two texts sharing any passage of ``gram + window - 1`` characters
therefore share a kept hash, and the kept positions say where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Window starts handled at once, which bounds the memory one long text takes.
PIECE = 1 << 18
#: Rows fingerprinted before their results go back to Spark.
TOGETHER = 256


def selected(text: str | None, gram: int = 10, window: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions in code points, in text order.

    A text shorter than ``gram`` is hashed whole; an empty or null one has no hashes.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    window = min(window, len(codes) - gram + 1)
    kept = [pick(codes[at : at + PIECE + gram + window - 2].astype(np.uint64), gram, window) + np.array([[0], [at]], np.int64) for at in range(0, len(codes) - gram - window + 2, PIECE)]
    hashes, places = np.concatenate(kept, axis=1)
    new = np.append(True, np.diff(places) != 0)
    return hashes[new].astype(np.uint32), places[new]


def pick(codes: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Hash and position of the choice of every window, with neighbouring repeats left out."""
    rolled = codes[: len(codes) - gram + 1].copy()
    for i in range(1, gram):
        rolled = rolled * BASE + codes[i : len(codes) - gram + 1 + i]
    # The hash stands above the position counted from the right, so the minimum is the rightmost smallest hash.
    last = np.uint64(0xFFFFFFFF)
    least = ((rolled * MIX) >> np.uint64(32) << np.uint64(32)) | (last - np.arange(len(rolled), dtype=np.uint64))
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    least = least[np.append(True, least[1:] != least[:-1])]
    return np.stack((least >> np.uint64(32), last - (least & last))).astype(np.int64)


def fingerprint_texts(
    rows: DataFrame, texts: list[str], likeness: dict[str, tuple[str, str]] | None = None, gram: int = 10, window: int = 20
) -> DataFrame:
    """Replace text columns by their fingerprints; other columns stay.

    A fingerprint has ``hashes``, hexadecimal text with eight digits each, and their
    ``positions``.  ``likeness`` adds columns: each name gets :func:`alike` of the two text
    columns' fingerprints.  A text that stands in two neighbouring rows, as when each
    row holds the next one's text too, is fingerprinted once.
    """
    wanted = likeness or {}
    kinds = [f"`{name}` " + ("struct<hashes:string,positions:array<bigint>>" if name in texts else kind) for name, kind in rows.dtypes]

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                hashes = {}
                prints = list(row_prints([columns[name] for name in texts], gram, window))
                for name, kept in zip(texts, zip(*prints, strict=True), strict=True):
                    hashes[name] = [found for found, _ in kept]
                    places = pa.array([places for _, places in kept], pa.list_(pa.int64()))
                    columns[name] = pa.StructArray.from_arrays([pa.array(hashes[name], pa.string()), places], ["hashes", "positions"])
                for name, (one, other) in wanted.items():
                    columns[name] = pa.array(map(alike, hashes[one], hashes[other]), pa.float64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(winnow, ", ".join([*kinds, *(f"`{name}` double" for name in wanted)]))


def row_prints(columns: list[pa.Array], gram: int, window: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Hexadecimal hashes and positions of every row's texts; only one row's texts are held at a time."""
    before = {}
    for cells in zip(*columns, strict=True):
        texts = [cell.as_py() for cell in cells]
        own = {}
        for text in texts:
            if text not in own:
                own[text] = before.get(text) or shown(*selected(text, gram, window))
        yield [own[text] for text in texts]
        before = own


def shown(hashes: np.ndarray, places: np.ndarray) -> tuple[str, np.ndarray]:
    return hashes.astype(">u4").tobytes().hex(), places


def alike(one: str, other: str) -> float:
    """Hashes in both, each as often as where it is rarer, by hashes in either, as often as where it is more common."""
    if one == other:
        return 1.0
    (a, a_times), (b, b_times) = (np.unique(np.frombuffer(bytes.fromhex(h), np.uint32), return_counts=True) for h in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(a_times[i], b_times[j]).sum()
    return float(both / (a_times.sum() + b_times.sum() - both))
