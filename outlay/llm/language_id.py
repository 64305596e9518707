"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a window; each filter's
strongest response in the window goes to a softmax layer.  A text is cut into
windows of a fixed length, which are classified in batches, and its languages'
probabilities are averaged over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of text per window.
WINDOW = 256
#: Bytes that each kind of filter sees.
WIDTHS = (2, 3, 4)
#: Windows classified at once, which bounds memory.
BATCH = 64
UNKNOWN = "und"


@dataclass(frozen=True)
class ByteNetwork:
    """``filters`` holds, for each width, every filter's response to each byte at each place: (width, 256, filters)."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    offsets: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place of every window."""
        for table in self.filters:
            steps = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :steps]]
            for place in range(1, len(table)):
                response += table[place][windows[:, place : place + steps]]
            yield response

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = np.concatenate([response.max(axis=1) for response in self.responses(windows)], axis=1)
        return softmax(np.maximum(strongest, 0) @ self.output + self.offsets)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of every whole text and its probability; ``und`` and 0 for texts without a letter."""
        sums = np.zeros((len(texts), max(1, len(self.languages))))
        if self.languages:
            for owners, windows, lengths in batched_windows(texts):
                np.add.at(sums, owners, self.probabilities(windows) * lengths[:, None])
        totals = sums.sum(axis=1)
        best = sums.argmax(axis=1)
        known = totals > 0
        names = [self.languages[at] if sure else UNKNOWN for at, sure in zip(best, known, strict=True)]
        return names, (sums[np.arange(len(texts)), best] / np.where(known, totals, 1)).tolist()


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a whole text, padded with zeros, and how many bytes of it each holds."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    count = -(-len(data) // WINDOW)
    padded = np.zeros(count * WINDOW, np.uint8)
    padded[: len(data)] = data
    lengths = np.full(count, WINDOW)
    lengths[-1:] = len(data) - (count - 1) * WINDOW
    return padded.reshape(count, WINDOW), lengths


def batched_windows(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of windows with the place of the text each belongs to; texts without a letter have none."""
    held: list[tuple] = []
    size = 0
    for owner, text in enumerate(texts):
        if not has_letter(text):
            continue
        windows, lengths = windows_of(text)
        for at in range(0, len(windows), BATCH):
            part = windows[at : at + BATCH]
            if size + len(part) > BATCH:
                yield tuple(np.concatenate(column) for column in zip(*held, strict=True))
                held, size = [], 0
            held.append((np.full(len(part), owner), part, lengths[at : at + BATCH]))
            size += len(part)
    if held:
        yield tuple(np.concatenate(column) for column in zip(*held, strict=True))


def labelled_passages(documents: DataFrame, key: str, text: str, language: str, rows: int = 1000, length: int = 1000) -> list[tuple[str, str]]:
    """Passages with their language: at most ``length`` characters of at most ``rows`` texts per language.

    Texts are chosen by a hash of the key, and a hash also says where the passage starts.
    """
    known = documents.select(documents[f"`{key}`"].alias("doc"), documents[f"`{language}`"].cast("string").alias("language")).dropna()
    # Hashes are spread evenly, so this leaves little more than ``rows`` texts of a language to rank.
    sizes = known.groupBy("language").agg(F.count("*").alias("texts"))
    low = F.xxhash64("doc") / float(1 << 64) + 0.5 < F.lit(1.2 * rows) / F.col("texts")
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("doc"), "doc"))
    chosen = known.join(sizes, "language").filter(low).select("doc", "language").dropDuplicates(["doc"])
    chosen = chosen.withColumn("place", place).filter(F.col("place") <= rows).drop("place")
    texts = documents.select(documents[f"`{key}`"].alias("id"), documents[f"`{text}`"].alias("text"))
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.length("text") - length + 1, F.lit(1))).cast("int") + 1
    # At most ``rows`` keys per language, so sending them to every task is safe.
    found = texts.join(F.broadcast(chosen), F.col("id") == F.col("doc")).select("id", "language", F.substring("text", start, F.lit(length)).alias("passage"))
    return [(row.passage, row.language) for row in sorted(found.dropDuplicates(["id"]).collect(), key=lambda row: row.id)]


def train(
    passages: list[tuple[str, str]], filters: int = 16, epochs: int = 6, batch: int = 32, rate: float = 0.05, seed: int = 7
) -> ByteNetwork:
    """Fit filters and softmax layer by gradient descent on windows, some of them cut short as brief texts are.

    Without passages the network knows no language and answers ``und``.
    """
    usable = [(text, language) for text, language in passages if has_letter(text)]
    languages = sorted({language for _, language in usable})
    draw = np.random.default_rng(seed)
    tables = [draw.normal(0, 0.1, (width, 256, filters)).astype(np.float32) for width in WIDTHS]
    size = filters * len(WIDTHS)
    net = ByteNetwork(languages, tables, draw.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if not usable:
        return net
    pieces = [(windows_of(text)[0], languages.index(language)) for text, language in usable]
    windows = np.concatenate([found for found, _ in pieces])
    labels = np.concatenate([np.full(len(found), label) for found, label in pieces])
    weights = [*net.filters, net.output, net.offsets]
    seen = [np.full_like(weight, 1e-3) for weight in weights]
    for order in (draw.permutation(len(windows)) for _ in range(epochs)):
        for chosen in (order[at : at + batch] for at in range(0, len(order), batch)):
            shown, ends = windows[chosen].copy(), draw.integers(8, 2 * WINDOW, len(chosen))
            shown[np.arange(WINDOW) >= ends[:, None]] = 0
            slopes = gradients(net, shown, labels[chosen])
            for weight, slope, past in zip(weights, slopes, seen, strict=True):
                past += slope * slope
                weight -= rate * slope / np.sqrt(past)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy; through pooling, only each filter's strongest place learns."""
    peaks, places = [], []
    for response in net.responses(windows):
        at = response.argmax(axis=1)
        places.append(at)
        peaks.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
    strongest = np.concatenate(peaks, axis=1)
    hidden = np.maximum(strongest, 0)
    errors = softmax(hidden @ net.output + net.offsets)
    errors[np.arange(len(labels)), labels] -= 1
    errors /= len(labels)
    back = (errors @ net.output.T) * (strongest > 0)
    slopes, rows, first = [], np.arange(len(labels))[:, None], 0
    for table, at in zip(net.filters, places, strict=True):
        slope, count = np.zeros_like(table), table.shape[2]
        own = slice(first, first + count)
        for place in range(len(table)):
            np.add.at(slope[place], (windows[rows, at + place], np.arange(count)), back[:, own])
        slopes.append(slope)
        first += count
    return [*slopes, hidden.T @ errors, errors.sum(axis=0)]


def identify(text: Column, network: ByteNetwork) -> Column:
    """Every text's ``language`` and ``probability``."""
    shared = SparkSession.active().sparkContext.broadcast(network)

    @F.pandas_udf("language string, probability double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"language": names, "probability": scores})

    return predicted(text)
