"""Archives written from pages read back to the same pages, record by record."""

import base64
import gzip
import hashlib

from geoweft.llm.warc import _open, archive_pages, read_records


def test_round_trip(spark):
    html = ["<p>one</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb", "é😀\n" * 30_000, "<p>one</p>", "x", "<p>one</p>", ""]
    pages = spark.createDataFrame([(i + 3, f"http://example.org/ {i}\n" if i else None, h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    index = archive_pages(pages.repartition(3))
    got = {r.page_id: r for r in read_records(index).collect()}
    assert len(got) == index.count() == len(html)
    first = {}
    for i, h in enumerate(html, 3):
        data = (h or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = first.setdefault(data, i)
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload == (data if original == i else None)
    # Every file is a plain sequence of members that any gzip reader inflates.
    for name in {r.archive for r in index.collect()}:
        system, inner = _open(name)
        with system.open_input_stream(inner, compression=None) as f:
            assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\n")


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", "same")] * 2 + [(2, "u", "same"), (None, None, None)], "page_id long, url string, html string")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_records(archive_pages(pages)).collect())
    assert got == [(0, "response", 0), (1, "response", 0), (1, "response", 0), (2, "revisit", 1)]
    assert read_records(archive_pages(pages.limit(0))).count() == 0
