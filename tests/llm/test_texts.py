import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from outlay.llm import license_scan, mixing, packing, secrets, simhash, winnowing
from outlay.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int, row int"
ODD = ["", None, " \n ", "a", "a b", "ß 𝒳 naïve", "word " * 40_000, "same text here now", "same text here now"]


def documents(spark, texts, sources=None):
    rows = [(i, t, None, sources[i] if sources else None, None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_winnowing(text, gram, window):
    """Window by window, from each gram's own hash."""
    if not text:
        return []
    codes = [ord(c) for c in text]
    gram = min(gram, len(codes))
    hashes = []
    for i in range(len(codes) - gram + 1):
        value = 0
        for c in codes[i : i + gram]:
            value = (value * 0x100000001B3 + c) % 2**64
        hashes.append(value * 0x9E3779B97F4A7C15 % 2**64 >> 32)
    window = min(window, len(hashes))
    kept = {max((-hashes[j], j) for j in range(i, i + window)) for i in range(len(hashes) - window + 1)} if hashes else set()
    return sorted((j, -h) for h, j in kept)


@pytest.mark.parametrize("piece", [7, 1 << 18])
def test_winnowing_keeps_the_rightmost_minimum_of_every_window(monkeypatch, piece):
    monkeypatch.setattr(winnowing, "PIECE", piece)
    draw = random.Random(5)
    for length in (0, 1, 4, 5, 12, 13, 90, 400):
        text = "".join(draw.choice("abé𝒳") for _ in range(length))
        hashes, places = winnowing.selected(text, 5, 8)
        assert list(zip(places.tolist(), hashes.tolist(), strict=True)) == plain_winnowing(text, 5, 8)


def test_fingerprints_of_odd_texts(spark):
    frame = documents(spark, ODD).withColumn("blank", F.lit(""))
    rows = winnowing.fingerprint_texts(frame, ["text", "blank"], {"near": ("text", "blank")}).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].text.hashes == found[1].text.hashes == "" and found[0].near == 1.0 and found[7].near == 0.0
    assert found[7].text.hashes == found[8].text.hashes != ""
    assert len(found[3].text.hashes) == 8 * len(found[3].text.positions) == 8
    assert (found[3].fingerprint, found[3].row) == ("x", 2)


def test_license_passages(spark):
    notice = "Released\nunder the  MIT License"
    rows = documents(spark, [f"Some words. {notice}. More the under.", "released the license under", *ODD, f"{notice} {notice}"])
    found = license_scan.find_licenses(rows, "doc_id", "text").collect()
    assert [(r.doc_id, r.license, r.passage, r.start, r.coverage) for r in found] == [
        (0, "MIT", notice, 12, 1.0), (len(ODD) + 2, "MIT", notice, 0, 1.0), (len(ODD) + 2, "MIT", notice, len(notice) + 1, 1.0)
    ]


def test_usual_license_wordings(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    full = {name: texts[-1] for name, texts in license_scan.all_templates().items() if len(texts[-1]) > 500}
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only"} <= set(full)
    wordings = [
        ("MIT", "Licensed under the MIT License"),
        ("MIT", "Released by Acme Research Ltd under the terms of the MIT License"),
        ("GPL-3.0-or-later", gpl),
        ("GPL-2.0-or-later", gpl.replace("version 3", "version 2")),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        *full.items(),
    ]
    rows = documents(spark, [f"Some words first. {text} More words." for _, text in wordings])
    found = [(r.doc_id, r.license) for r in license_scan.find_licenses(rows, "doc_id", "text").collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(wordings)]
    twice = documents(spark, [f"{full['MIT']} Between. {full['MIT']}", "The MIT museum is under new management, and the license to sell tea was released."])
    assert [(r.doc_id, r.license) for r in license_scan.find_licenses(twice, "doc_id", "text").collect()] == [(0, "MIT")] * 2


def test_full_texts_may_be_interrupted(spark):
    full = license_scan.all_templates()["MIT"][-1].split()
    other = "unlike everything stated here we sell tea and cake on sundays".split()
    texts = [" ".join(full[:90] + (other * 400)[:gap] + full[90:]) for gap in (25, 35, 4000)] + [" ".join(full[:90] + other + full[:90])]
    found = license_scan.find_licenses(documents(spark, texts), "doc_id", "text").collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(i, "MIT", 1.0) for i in range(3)]


def test_notices_stand_together_in_a_sentence(spark):
    texts = [
        "under the supervision of the ISC, our driving license",
        "Creative people. The Commons debated attribution; 4.0 percent",
        "I lost my license. MIT researchers found it under the GNU. GPL v3",
        "x\n# SPDX-License-Identifier: MIT\nimport x",
        "License: MIT",
        "It is under the GNU GPL v3",
        "SPDX-License-Identifier: Apache-2.0",
    ]
    found = license_scan.find_licenses(documents(spark, texts), "doc_id", "text").collect()
    assert [(r.doc_id, r.license) for r in found] == [(3, "MIT"), (4, "MIT"), (5, "GPL-3.0-only"), (6, "Apache-2.0")]


def test_alignment_recurses_into_gaps():
    a, b = "x the a the b the y".split(), "the a the b the".split()
    assert license_scan.align(a, b, 0, len(a), 0, len(b)) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
    assert license_scan.ascending([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choice(["Alpha,", "beta.", "ÉTÉ", "it's", "x1", "..", "<|endoftext|>"]) for _ in range(draw.randrange(900))) for _ in range(60)]
    rows = packing.pack_documents(documents(spark, texts).coalesce(2), "doc_id", "text", path).collect()
    tokenizer = Tokenizer.from_file(path)
    sequences = {}
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.token_ids, np.uint32) for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        sizes.append(sum(n for _, n in parts))
    assert max(sizes) <= 2048 and sum(size < 2048 for size in sizes) <= 2


def test_packing_balances_cost():
    packer = packing.Packer(100, 1.0, 0.1)
    for doc_id, length in enumerate([90, 50, 50, 40, 40, 10, 10, 10]):
        packer.add(doc_id, np.zeros(length, np.uint32))
    rows = packer.packed(0, last=True).to_pylist()
    assert {r["sequence_id"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0, 1, 2}


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_brute_force(spark, monkeypatch):
    texts = [t for t in ODD] + [f"A b\tc {i}" for i in range(50)]
    rows = documents(spark, texts)
    rows = rows.union(rows.limit(3))
    found = simhash.near_duplicates(rows, "doc_id", "text").collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {(r.doc_id, r.fingerprint % 2**64) for r in found} == set(prints.items())
    assert len(found) == len(texts) + 3
    monkeypatch.setattr(simhash, "PIECE", 5)
    assert all(simhash.majority(t, 3) % 2**64 == prints[i] for i, t in enumerate(texts[:6]))


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 5, 7])
def test_byte_index_finds_every_close_pair(spark, bits):
    draw = random.Random(bits)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for value in list(prints):
        for flips in (1, 2, 3, 5, 6):
            prints.add(value ^ sum(1 << i for i in draw.sample(range(64), flips)))
    prints = sorted(prints)
    frame = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "first_id long, fingerprint long")
    found = {frozenset(r) for r in simhash.links(frame, bits).collect()}
    assert found == {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= bits}


def test_the_byte_index_is_never_sent_around_whole(spark, tmp_path):
    # Read from files, the table of fingerprints looks small, while its index has 28 rows for each.
    spark.createDataFrame([(i, i) for i in range(9)], "first_id long, fingerprint long").write.parquet(f"{tmp_path}/prints")
    plan = simhash.links(spark.read.parquet(f"{tmp_path}/prints"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_large_group_of_near_copies_is_linked_whole(spark):
    draw = random.Random(9)
    start = draw.getrandbits(64)
    prints = sorted({start} | {start ^ (1 << i) for i in range(64)} | {start ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)})
    frame = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "first_id long, fingerprint long")
    linked = components.smallest_reachable(simhash.links(frame, 2), "one", "other").collect()
    assert len(linked) == len(prints) == 2081 and {r.component for r in linked} == {0}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    names = draw.sample(range(1000), 200)
    pairs = list(zip(names[:60], names[1:61], strict=True)) + [(names[70], n) for n in names[71:120]] + [(5000, 5001), (5001, 5000)]
    found = {r.id: r.component for r in components.smallest_reachable(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    expected = {n: min(names[:61]) for n in names[:61]} | {n: min(names[70:120]) for n in names[70:120]} | {5000: 5000, 5001: 5000}
    assert found == expected
    assert components.smallest_reachable(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_mix_reaches_targets(spark):
    draw = random.Random(4)
    sources = ["b"] * 300 + ["a"] * 40 + [None] * 200 + ["c"] * 10
    texts = [" ".join(["w"] * draw.randrange(0, 400)) for _ in sources]
    texts[0] = None
    frame = documents(spark, texts, sources)
    rows = mixing.mix_sources(frame, "doc_id", "source", mixing.word_count(F.col("text"))).collect()
    assert len(rows) == len(texts)
    size = {s: sum(len((t or "").split()) for t, of in zip(texts, sources, strict=True) if of == s) for s in set(sources)}
    weight, total = {"a": 1, "b": 2, "c": 3, None: 1}, sum(size.values())
    target, full = {}, set()
    while True:
        left = total - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in size if o not in full) for s in size}
        if not (over := {s for s in size if s not in full and target[s] > 3 * size[s]}):
            break
        full |= over
    for s in size:
        own = [r for r in rows if sources[r.doc_id] == s]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(size[s], round(target[s], 6))}
        assert abs(sum(r.taken for r in own) - target[s]) <= 0.01 * target[s] + 5
        assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in own)
        # Rates as numpy finds them: halving the stretch that holds the source's tilt.
        sizes = np.array([r.size for r in own], float)
        low, high = -50.0, 50.0
        for _ in range(200):
            tilt = (low + high) / 2
            rates = np.minimum(np.exp(np.minimum(tilt * sizes, 50)), 3)
            low, high = (tilt, high) if rates @ sizes < target[s] else (low, tilt)
        assert all(abs(r.rate - expected) < 1e-4 for r, expected in zip(own, rates, strict=True))
    empty = mixing.mix_sources(frame.limit(0), "doc_id", "source", mixing.word_count(F.col("text")))
    assert empty.count() == 0


def test_secrets_and_their_owners(spark):
    # Invented credentials.
    own, shared = "AKIA" + "Q7Z" * 6, "0123456789abcdef" * 2
    texts = [f"𝒳 Password = '{own}' and token=ab secret: zz token:abcdefg", f"key {shared}", f"{shared} {shared}", f"x {shared}", f"{shared}", *ODD]
    rows = documents(spark, texts, [f"s{i}" for i in range(len(texts))])
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(rows, "doc_id", "text", "source").collect()}
    assert [(s.kind, texts[0][s.start : s.end], s.live) for s in found[0]] == [
        ("assign", f"Password = '{own}", True), ("access", own, True), ("assign", "token:abcdefg", True)
    ]
    assert [(s.kind, s.start, s.end, s.owners, s.live) for s in found[2]] == [("hex", 0, 32, 4, False), ("hex", 33, 65, 4, False)]
    assert all(found[i] == [] for i in range(5, len(texts)))
    assert secrets.find_secrets(rows.limit(0), "doc_id", "text", "source").count() == 0


def test_secrets_equal_a_plain_scan(spark):
    # Invented credentials; one is copied into many texts of a single owner.
    draw = random.Random(11)
    parts = ["AKIA" + "B2" * 8, "AKIA", "f" * 24, "0a" * 13, "api_key", "TOKEN", "=", ": ", '"', "'", " ", "\n", "𝒳é", "abc.def_9", "password", "secret", "x" * 7]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(300)] + ["token=copied-one-1234"] * 30
    rows = documents(spark, texts, [f"s{i % 40}" if i < 300 else "s1" for i in range(330)])
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(rows, "doc_id", "text", "source").collect()}
    expected, places = {}, {}
    for i, text in enumerate(texts):
        expected[i] = []
        for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
            for match in re.finditer(pattern, text):
                if len(match[group]) >= least:
                    if rank < 3:
                        expected[i].append((match.start(), rank, match.end(), kind, match[group]))
                    places.setdefault(match[group], set()).add((f"s{i % 40}" if i < 300 else "s1", i))
    for i in expected:
        base = [(s.start, s.rank, s.end, s.kind, s.owners, s.repositories, s.live) for s in found[i] if s.rank < 3]
        counts = [(*span[:4], len({owner for owner, _ in places[span[4]]}), len(places[span[4]])) for span in sorted(expected[i])]
        assert base == [(*span, span[4] < 3 and span[5] < 10) for span in counts]
    assert not found[310][0].live and found[310][0].owners == 1
