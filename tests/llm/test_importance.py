import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from outlay.llm import importance


def plain_sample(documents, targets, longest, buckets, percent, least):
    """The same draw in plain Python: words by a character pattern, n-grams by slices."""

    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(gram.encode()) % buckets for gram in grams], len(words)

    own = {key: features(text) for key, text in documents}
    corpus, target = Counter(b for found, _ in own.values() for b in found), Counter(b for text in targets for b in features(text)[0])
    size, goal = corpus.total() + buckets, target.total() + buckets
    rows = {}
    for key, (found, words) in own.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * size / ((corpus[b] + 1) * goal))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    eligible = sorted((key for key in rows if rows[key][4] >= least), key=lambda key: (-rows[key][2], key))
    for rank, key in enumerate(eligible[: percent * len(eligible) // 100], 1):
        rows[key][3] = rank
    return {key: tuple(row) for key, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, longest):
    texts = ["Ein Haus, ein-Haus; İstanbul\x00x 12", None, "", " .,", "a b c " * 40, "ÀÉ é É x y", "word " * 60_000]
    documents = [(i, texts[i % 7] if i % 7 != 4 else f"a b c{i} " * (i % 50)) for i in range(300)]
    targets = ["a b c4 d", "ein Haus am See", None]
    table = spark.createDataFrame([(*row, 1, 2) for row in documents], "id long, text string, rank int, buckets int")
    goal = spark.createDataFrame([(text,) for text in targets], "text string")
    rows = importance.importance_sample(table, "id", "text", goal, "text", percent=30, longest=longest, buckets=500).collect()
    assert len(rows) == 300
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank, r.n_words) for r in rows} == plain_sample(documents, targets, longest, 500, 30, 20)


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], "id long, text string")
    some = spark.createDataFrame([(None, "w " * 30), (None, "w " * 30), (1, "w " * 30)], "id long, text string")
    assert importance.importance_sample(none, "id", "text", some, "text").count() == 0
    rows = importance.importance_sample(some, "id", "text", none, "text", percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
