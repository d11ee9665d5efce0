import hashlib
import struct

import pytest

from cadence.llm import warc

LONG = "<p>A page that several addresses serve.</p>" * 5
#: Made-up pages: copies, short copies, nulls, odd URLs, a repeated id and a huge page.
PAGES = [
    (5, "http://a.example/1", LONG), (3, "http://a.example/2", LONG), (9, None, LONG), (None, "http://a.example/3", LONG),
    (1, "http://b.example/ x\r\ny", "short"), (2, "http://b.example/", "short"), (4, "", None), (-7, "http://c.example/é", ""),
    (6, "http://d.example/", "é😀\r\n\r\n" * 200_000), (8, "u", "x" * 99), (10, "u", "x" * 99), (11, "u", "y" * 100), (11, "v", "y" * 100),
    (None, "w", "z" * 300), (None, "w", "z" * 300), (2**63 - 1, "t", "P*M\x18\0\0\0\0" * 40), (-(2**63), "t", "P*M\x18\0\0\0\0" * 40),
]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if len((html or "").encode()) >= 100 and page is not None:
            first[html] = min(page, first.get(html, page))
    for page, _, html in rows:
        data, target = (html or "").encode(), first.get(html)
        target = None if target == page else target
        yield page, len(data), hashlib.sha256(data).hexdigest(), "response" if target is None else "revisit", target


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_pages_read_back_as_written(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_archives(pages, f"{tmp_path}/a")
    read = warc.read_archives(spark, f"{tmp_path}/a", payloads=True).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert in_order([r[c] for c in columns] for r in read) == in_order(expected(PAGES))
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in read if r.record_type == "response")
    assert {r.page_id: r.url for r in read if r.page_id in (1, 4)} == {1: "http://b.example/%20x%0D%0Ay", 4: "about:blank"}
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_all_pages_of_a_folder(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()
    assert in_order(warc.archive_pages(spark, sf001).collect()) == in_order(expected(pages))


def test_an_archive_leads_with_its_dictionary_and_keeps_records_apart():
    zstandard = pytest.importorskip("zstandard")
    records = [warc.page_record(k, f"http://x.example/{k}", f"<p>Made-up page {k} {k * k}</p>".encode() * 9, "ab" * 32, None, "") for k in range(3000)]
    frames = list(warc.compressed(records))
    magic, size = struct.unpack("<II", frames[0][:8])
    assert magic == 0x184D2A5D and size == len(frames[0]) - 8 and len(frames) == len(records) + 1
    shared = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(frames[0][8:]))
    assert zstandard.ZstdDecompressor(dict_data=shared).decompress(frames[100]) == records[99]
    assert sum(map(len, frames)) < 0.7 * sum(len(zstandard.compress(r)) for r in records)
    assert list(warc.records_of(b"".join(frames))) == records
    with pytest.raises(ValueError):
        list(warc.records_of(b"".join(frames)[:-3]))


def test_a_changed_payload_is_noticed():
    record = warc.page_record(1, "http://x.example/", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "")
    assert warc.parse_record(record)[1:] == (7, b"payload")
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))


@pytest.mark.parametrize("page", [None, 0, -1, 1, 2**63 - 1, -(2**63)])
def test_record_ids_carry_page_ids(page):
    assert warc.page_of(warc.record_id(page, "f" * 64)) == page
