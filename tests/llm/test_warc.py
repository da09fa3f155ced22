import base64
import gzip
import hashlib

import pytest

from dealscope.llm.warc import read_archive, register, write_archive

# Made-up pages, among them copies, an empty and a missing one.
HTML = ["<p>one</p>", "<p>two é🙂</p>", "<p>one</p>", "", None, "<p>one</p>", "x\r\n\r\nWARC/1.1\r\n" * 9000]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('warc')}/pages"
    pages = spark.createDataFrame([(10 + i, f"http://example.com/{i} a\nb", h, "x") for i, h in enumerate(HTML)],
                                  "page_id long, url string, html string, payload string")
    write_archive(pages.repartition(3), path)
    return path


def test_pages_round_trip(spark, archive):
    rows = {r.page_id: r for r in read_archive(spark, archive).collect()}
    assert sorted(rows) == list(range(10, 17))
    for i, html in enumerate(HTML):
        data = (html or "").encode()
        assert rows[10 + i].payload_bytes == len(data)
        assert rows[10 + i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {12: 10, 14: 13, 15: 10}
    payloads = spark.read.format("warc").load(archive).where("record_type = 'response'").select("record_id", "payload").collect()
    assert {r.record_id: bytes(r.payload) for r in payloads} == {f"urn:page:{10 + i}": (HTML[i] or "").encode() for i in (0, 1, 3, 6)}


def test_filters_reach_the_reader(spark, archive):
    df = spark.read.format("warc").schema("record_id string, record_type string").load(archive)
    assert {r.record_id for r in df.where("record_type = 'revisit' AND record_id LIKE 'urn:page:1%'").collect()} == {
        "urn:page:12", "urn:page:14", "urn:page:15"}
    assert df.where("record_type IN ('response', 'x')").count() == 4
    assert df.where("record_type = 'none'").count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bbbb"), (4, "bbbb")], "page_id long, html string").selectExpr("*", "'u' AS url")
    write_archive(pages, str(tmp_path / "w"), least_bytes=2)
    rows = read_archive(spark, str(tmp_path / "w")).collect()
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: None, 4: 3}


def foreign(kind, body, **headers):
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("pack, name", [(gzip.compress, "a.warc.gz"), (bytes, "a.warc")])
def test_archives_of_other_writers(spark, tmp_path, pack, name):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody" + b"z" * 300_000
    records = [foreign("warcinfo", b"software: x\r\n"), foreign("response", http, Content_Type="application/http; msgtype=response"),
               foreign("metadata", b"")]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    register(spark)
    df = spark.read.format("warc").load(str(tmp_path))
    assert [(r.record_type, len(r.payload)) for r in df.collect()] == [("warcinfo", 13), ("response", 300_004), ("metadata", 0)]
    assert [r.record_type for r in df.select("record_type").collect()] == ["warcinfo", "response", "metadata"]


def test_damaged_payloads_are_noticed(spark, tmp_path):
    record = foreign("response", b"text", WARC_Payload_Digest="sha1:" + "A" * 32)
    (tmp_path / "a.warc").write_bytes(record)
    register(spark)
    with pytest.raises(Exception, match="doesn't have its digest"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
