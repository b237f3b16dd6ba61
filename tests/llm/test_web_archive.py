"""Archives give back what was written, and damage is reported without losing other records."""

import hashlib

import pytest

from tidemark.llm.web_archive import archive_frames, parsed_record, read_archives, record_bytes, write_archives


def test_round_trip_with_odd_pages(spark, tmp_path):
    long_page = "<p>é\r\n\r\n" * 300
    pages = [(1, "http://a.example/1", long_page), (7, "http://a.example/7", long_page), (3, None, long_page),
             (4, "http://b.example", "short"), (5, "bad\r\nWARC-Type: x", "short"), (6, "u", None), (None, "u", ""),
             *[(100 + i, f"http://c.example/{i}", f"page {i} " * 50) for i in range(40)]]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    write_archives(frame, f"{tmp_path}/archives")
    got = {r["page_id"]: r for r in read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(got) == len(pages) and all(r["error"] is None for r in got.values())
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), got[page_id]
        revisit = page_id in (1, 3)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert (r["payload"] is None) if revisit else bytes(r["payload"]) == raw
    write_archives(frame.limit(0), f"{tmp_path}/none")


def test_damage_is_found(spark, tmp_path):
    payload = b"hello"
    record = record_bytes(1, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2024-01-01T00:00:00Z")
    assert parsed_record(record)["error"] is None
    assert "length" in parsed_record(record[:-3])["error"]
    assert "digest" in parsed_record(record.replace(b"hello", b"jello"))["error"]
    assert parsed_record(b"nonsense")["error"]
    pages = spark.createDataFrame([(i, "u", "text " * i) for i in range(30)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/a")
    content = bytes(spark.read.format("binaryFile").load(f"{tmp_path}/a").first()["content"])
    with pytest.raises(ValueError):
        list(archive_frames(content[:-30]))
