"""ARC files written by hand for these tests, converted to WARC and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from martworks.llm import warc

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
IMAGE = bytes(range(256)) + b"\n\n\r\n\r\nhttp://not.a/header 1.2.3.4 20000101000000 text/html 9999\nend\n"


def arc(version: int, records: list[tuple]) -> bytes:
    more = b" 200 - - 0 x.arc" if version == 2 else b""
    first = (b"filedesc://x.arc", b"0.0.0.0", b"19970102030405", b"text/plain", V2 if version == 2 else V1)
    return b"".join(b"%s %s %s %s%s %d\n%s\n" % (u, ip, date, media, more, len(data), data) for u, ip, date, media, data in [first, *records])


def http(payload: bytes, end: bytes = b"\r\n") -> bytes:
    return b"HTTP/1.0 200 OK" + end + b"Content-Type: x" + end + end + payload


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("arc")
    ip = b"10.0.0.1"
    one = [
        (b"http://a.example/with space", ip, b"19970102030405", b"image/png", http(IMAGE)),
        (b"http://a.example/empty", ip, b"19970102030406", b"text/html", http(b"")),
        (b"dns:a.example", ip, b"19970102030407", b"text/dns", b"a.example. 1 IN A 10.0.0.1\n"),
        (b"http://a.example/none", ip, b"19970102030408", b"text/html", b""),
    ]
    two = [
        (b"http://b.example/copy", ip, b"19960102030405", b"image/png", http(IMAGE, b"\n")),
        (b"http://b.example/long", ip, b"19980102030405", b"text/plain", http(b"line\n" * 300_000 + b"x")),
        (b"http://b.example/empty", ip, b"19980102030405", b"text/plain", http(b"")),
    ]
    (folder / "one.arc").write_bytes(arc(1, one))
    (folder / "two.arc.gz").write_bytes(gzip.compress(arc(2, two[:1])) + gzip.compress(arc(2, two[1:])))
    return str(folder)


def test_records_survive_conversion(spark, archives, tmp_path):
    source = warc.read_arc(spark, archives)
    assert source.where("truncated").count() == 0
    warc.write_warc(warc.convert(source), f"{tmp_path}/warc")
    rows = warc.read_warc(spark, f"{tmp_path}/warc").collect()
    assert len({r.record_id for r in rows}) == len(rows) == 10
    by_url = {r.url: r for r in rows if r.url}
    kinds = {u.split("/", 2)[-1]: r.record_type for u, r in by_url.items()}
    assert kinds == {
        "a.example/with space": "revisit", "a.example/empty": "response", "dns:a.example": "resource", "a.example/none": "resource",
        "b.example/copy": "response", "b.example/long": "response", "b.example/empty": "revisit",
    }
    copy, again = by_url["http://b.example/copy"], by_url["http://a.example/with space"]
    assert bytes(copy.payload) == IMAGE and again.payload is None and again.refers_to == copy.record_id
    assert bytes(again.http_head) == http(b"") and copy.archived == "1996-01-02T03:04:05Z"
    assert copy.payload_digest == again.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(IMAGE).digest()).decode()
    assert bytes(by_url["http://b.example/long"].payload) == b"line\n" * 300_000 + b"x"
    assert bytes(by_url["dns:a.example"].payload) == b"a.example. 1 IN A 10.0.0.1\n"


def test_short_payloads_are_all_kept(spark, archives):
    kinds = warc.convert(warc.read_arc(spark, archives), min_bytes=1).groupBy("record_type").count().collect()
    assert {r.record_type: r["count"] for r in kinds} == {"warcinfo": 3, "response": 4, "revisit": 1, "resource": 2}


def test_preferred_record_keeps_the_payload(spark, archives):
    kept = warc.convert(warc.read_arc(spark, archives), prefer=F.col("url")).where("record_type = 'response'")
    assert kept.where(F.col("record").cast("string").contains("a.example/with space")).count() == 1


def test_broken_archives(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(arc(1, [(b"http://a/", b"-", b"20000101000000", b"text/html", http(b"whole"))])[:-4])
    cut = warc.read_arc(spark, str(tmp_path / "cut.arc")).where("truncated").collect()
    assert len(cut) == 1 and bytes(cut[0].payload).startswith(b"wh")
    (tmp_path / "no.arc").write_bytes(b"something else\n")
    with pytest.raises(Exception, match="not an ARC header line"):
        warc.read_arc(spark, str(tmp_path / "no.arc")).collect()
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "none.arc").write_bytes(b"")
    assert warc.convert(warc.read_arc(spark, str(tmp_path / "empty"))).count() == 0


def test_digest_is_base32(spark):
    texts = ["", "a", "some text", "\x00é"] + [str(i) for i in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", warc.base32(F.sha1(F.col("t").cast("binary"))).alias("d")).collect()
    assert all(r.d == base64.b32encode(hashlib.sha1(r.t.encode()).digest()).decode() for r in rows)
