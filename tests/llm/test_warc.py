import gzip
import hashlib
import os

import pytest

from tallyloom.llm import warc

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = (b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
      b"Archive-length\n")
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def arc(version, records):
    block, middle = (V1, b" ") if version == 1 else (V2, b" 200 abc - 0 a.arc ")
    out = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain%b%d\n%b\n" % (middle, len(block), block)
    for url, date, content in records:
        out += b"%b 192.0.2.7 %b text/html%b%d\n%b\n" % (url, date, middle, len(content), content)
    return out


def test_archives_of_both_versions_are_converted(spark, scratch):
    long = b"\xff\r\n\r\nWARC/1.1\r\n\n" + "é".encode() * 100
    one = [(b"http://a/ b", b"20010203040506", HTTP + long), (b"http://c/", b"20000101000000", HTTP + long),
           (b"http://d/", b"bad", HTTP + b"short"), (b"dns:e", b"2002", b"192.0.2.9"), (b"http://f/", b"20020101000000", HTTP)]
    two = [(b"http://g/", b"20030101000000", HTTP + long), (b"http://h/", b"20030101000000", HTTP + b"short")]
    os.mkdir(scratch + "/arc")
    with open(scratch + "/arc/one.arc", "wb") as f:
        f.write(arc(1, one))
    with open(scratch + "/arc/two.arc.gz", "wb") as f:
        f.write(gzip.compress(arc(2, two)[:50]) + gzip.compress(arc(2, two)[50:]))
    warc.convert_arc(spark, scratch + "/arc", scratch + "/warc")
    got = {r.uri: r for r in warc.read_warc(spark, scratch + "/warc").collect()}
    assert len(got) == 7
    for url, _, content in one + two:
        row = got[url.decode()]
        payload = content[len(HTTP):] if content.startswith(HTTP) else content
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [got[u].type for u in ("http://c/", "http://a/ b", "http://g/", "http://d/", "http://h/", "dns:e")] == [
        "response", "revisit", "revisit", "response", "response", "resource"]
    assert got["http://g/"].refers_to == got["http://a/ b"].refers_to == got["http://c/"].record_id
    assert (got["http://a/ b"].date, got["http://d/"].date) == ("2001-02-03T04:05:06Z", "1970-01-01T00:00:00Z")


def test_a_wrong_length_is_an_error():
    with pytest.raises(ValueError, match="declares"):
        list(warc.arc_records(arc(1, [(b"http://a/", b"2001", b"abc")])[:-3]))
