import hashlib
import io
import re

import pytest

from outlay.llm import warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, record_id string")


def test_round_trip_with_revisits(spark):
    long = "ä" * 600
    rows = [(1, "http://a/", long, "x"), (2, None, long, None), (3, "http://b c", "short", None), (4, "", "short", None), (5, "u", None, None), (6, "u", "", None)]
    archives = warc.write_archives(warc.mark_revisits(pages(spark, rows), "page_id", "url", "html"), max_bytes=300)
    found = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert (found[1].kind, found[1].refers_to, found[1].payload_bytes, found[1].payload) == ("revisit", "2", 1200, None)
    assert {found[i].kind for i in (2, 3, 4, 5, 6)} == {"response"}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        assert found[page_id].payload_digest == hashlib.sha1(data).hexdigest()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload is None or bytes(found[page_id].payload) == data


def test_no_pages_give_no_records(spark):
    archives = warc.write_archives(warc.mark_revisits(pages(spark, []), "page_id", "url", "html"))
    assert warc.read_archives(archives).count() == 0


def records(count):
    rows = []
    for i in range(count):
        data = f"text {i} ".encode() * 50
        rows.append({"record_id": str(i), "refers_to": None, "target_uri": None, "payload": data, "payload_bytes": len(data), "payload_digest": hashlib.sha1(data).hexdigest()})
    return [warc.record_bytes(row) for row in rows]


# The archives below are damaged on purpose.
@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("damage", ["overwritten", "cut out", "noise before", "cut end"])
def test_salvage_recovers_the_records_around_damage(packed, damage):
    parts = [warc.member(r) if packed else r for r in records(4)]
    middle = len(parts[1]) // 2
    if damage == "overwritten":
        parts[1] = parts[1][:middle] + b"\0" * 9 + parts[1][middle + 9 :]
    elif damage == "cut out":
        parts[1] = parts[1][:middle]
    elif damage == "noise before":
        parts.insert(1, b"\x1f\x8b\x08 WARC/1.0 noise")
    else:
        parts[3] = parts[3][:-60]
    data = b"".join(parts)
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    lost = {"overwritten": {"1"}, "cut out": {"1"}, "noise before": set(), "cut end": {"3"}}[damage]
    assert {r["record_id"] for r in found if r["kind"] != "gap"} == {"0", "1", "2", "3"} - lost
    gaps = [r for r in found if r["kind"] == "gap"]
    assert gaps and all(r["problem"] and r["end"] > r["start"] for r in gaps)
    assert [r["start"] for r in found] == [0, *(r["end"] for r in found)][:-1]
    assert found[-1]["end"] == len(data)


@pytest.mark.parametrize("digests", [True, False])
@pytest.mark.parametrize("extra", [-30, 40, 700])
def test_wrong_lengths_cost_no_other_record(digests, extra):
    parts = records(4)
    if not digests:
        parts = [re.sub(rb"WARC-Payload-Digest: \S+\r\n", b"", part) for part in parts]
    parts[1] = re.sub(rb"Content-Length: (\d+)", lambda m: b"Content-Length: %d" % (int(m[1]) + extra), parts[1], count=1)
    data = b"".join(parts)
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    assert [r.get("record_id") for r in found] == ["0", None, "2", "3"]
    assert (found[1]["start"], found[1]["end"]) == (len(parts[0]), len(parts[0] + parts[1]))


@pytest.mark.parametrize("length", [60_000, 70_000, 300_000])
def test_long_headers_are_read_to_their_end(length):
    parts = records(3)
    parts[1] = parts[1].replace(b"WARC/1.1\r\n", b"WARC/1.1\r\nWARC-Target-URI: https://example.org/" + b"a" * length + b"\r\n", 1)
    data = b"".join(parts)
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    assert [r.get("record_id") for r in found] == ["0", "1", "2"] and len(found[1]["target_uri"]) == length + 20
