import gzip
import os

from fleetstream.llm.warc import archive_pages, read_archives

# Pages are made up for the test.
LONG = "<p>" + "é" * 100
PAGES = [(5, "https://a.example/1", LONG), (3, "https://a.example/2", LONG), (4, None, LONG), (6, "u\r\nv", "short"),
         (7, "u", "short"), (8, "u", None), (9, "u", ""), (None, "u", LONG), (10, "u", "x\r\n\r\nWARC/1.1\r\n")]


def test_archives_give_back_what_went_in(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        if page is None:
            continue
        row = rows[f"<urn:page:{page}>"]
        payload = (html or "").encode()
        assert row.payload_length == len(payload)
        copied = page in (4, 5)
        assert row.record_type == ("revisit" if copied else "response")
        assert row.refers_to == ("<urn:page:3>" if copied else None)
        assert row.payload is None if copied else bytes(row.payload) == payload
    for name in os.listdir(tmp_path / "archives"):
        assert gzip.open(tmp_path / "archives" / name).read().startswith(b"WARC/1.1")


def test_only_what_is_asked_for_is_read(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    assert read_archives(spark, path).count() == 0
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        revisits = read_archives(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
        assert {r.record_id for r in revisits.collect()} == {"<urn:page:4>", "<urn:page:5>"}
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up archives: plain text, one gzip member per record, and header names in another case."""
    page = b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\nhel\r\n"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\nx: y\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:b>\r\nContent-Type: application/http; msgtype=response\r\n"
        b"WARC-Target-URI: http://b.example/\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(page), page)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    expected = [("<urn:a>", "warcinfo", 4, b"x: y")] * 2 + [("<urn:b>", "response", 5, b"hel\r\n")] * 2
    found = read_archives(spark, f"file://{tmp_path}").orderBy("record_id").collect()
    assert [(r.record_id, r.record_type, r.payload_length, bytes(r.payload)) for r in found] == expected


def test_records_have_all_lines_that_the_format_asks_for(spark, tmp_path):
    archive_pages(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string"), f"file://{tmp_path}/a")
    for name in os.listdir(tmp_path / "a"):
        head = gzip.open(tmp_path / "a" / name).read().partition(b"\r\n\r\n")[0].decode()
        assert all(f"\r\n{line}: " in head for line in ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length"))
