"""Hamming search against brute force, and archives read back."""

import gzip
import hashlib
import zlib

import numpy as np

from ledgerline.llm.hamming_search import nearest_codes, sign_code
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.session import fresh_path


def test_nearest_codes(spark):
    random = np.random.default_rng(3)
    codes = random.integers(-(2**63), 2**63 - 1, 400).tolist()
    # Copies and near copies give ties.
    codes += [codes[0]] * 15 + [codes[1] ^ (1 << b) for b in range(20)]
    rows = [*enumerate(codes), (9000, None), (None, 5)]
    frame = spark.createDataFrame(rows, "id long, code long")
    found = nearest_codes(frame, frame.where("id % 50 = 0 or id = 1"), k=7).collect()
    for query in {r.query_id for r in found}:
        best = sorted((((codes[query] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert len({r.query_id for r in found}) == 10
    assert nearest_codes(frame.limit(0), frame).count() == 0


def test_sign_code(spark):
    vectors = spark.createDataFrame([(1, [1.0, -1.0, 2.0]), (2, None), (3, [])], "id long, v array<double>")
    assert [r[0] for r in vectors.orderBy("id").select(sign_code(vectors["v"])).collect()] == [5, None, None]


def test_archives(spark):
    long, short = "é\r\n\r\nWARC/1.1\r\n" * 20, "short"
    rows = [(5, "http://b.example", long), (2, "http://a.example\nx", long), (3, None, short), (4, "u", short), (6, "u", None), (7, "v", long)]
    path = fresh_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    found = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        2: ("response", None), 5: ("revisit", "urn:page:2"), 7: ("revisit", "urn:page:2"),
        3: ("response", None), 4: ("response", None), 6: ("response", None),
    }
    for page, _, html in rows:
        body, row = (html or "").encode(), found[page]
        assert row.payload_length == len(body) and row.payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
        assert row.payload == (body if row.record_type == "response" else None)
    records = read_archives(spark, path)
    assert records.where("record_type = 'revisit' and target_uri like 'http://b%'").count() == 1
    assert read_archives(spark, path, with_payload=False).where("payload is not null").count() == 0


def test_empty_archives(spark):
    path = fresh_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_foreign_archive(spark, tmp_path):
    """Records of other types and sources, plain and compressed."""
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % b"warcinfo" + record % b"resource")
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record % b"warcinfo") + gzip.compress(record % b"metadata"))
    found = read_archives(spark, str(tmp_path))
    assert found.count() == 4 and found.where("record_type = 'resource'").first().payload == b"body"


def test_archives_written_later_join_earlier_ones(spark):
    path, schema = fresh_path(spark, "archives"), "page_id long, url string, html string"
    for page in (1, 2):
        write_archives(spark.createDataFrame([(page, "u", f"text {page}")], schema), path)
    assert sorted(r.payload for r in read_archives(spark, path).collect()) == [b"text 1", b"text 2"]


def test_an_odd_http_length_is_passed_over(spark, tmp_path):
    """An archive made up for the test, with a repeated length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4, 4\r\n\r\nbody"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
    (tmp_path / "odd.warc").write_bytes(head.encode() + http + b"\r\n\r\n")
    (record,) = read_archives(spark, str(tmp_path)).collect()
    assert (record.payload, record.payload_length) == (b"body", 4)


def test_shards_hold_whole_documents(spark, folder_small):
    from ledgerline.llm.jobs import document_shards

    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder_small}/documents.parquet").collect()}
    rows = document_shards(spark, folder_small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in documents.items()
    }
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
