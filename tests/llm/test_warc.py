"""Web archives: what was written is read back, from any split of the files."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io

import pytest

from waterline.llm import warc
from waterline.session import fresh_folder

SHARED = "<p>" + "long text é " * 200
# Made-up pages: copies, short copies, nulls, an embedded record and gzip magic as text, repeated rows and a very long page.
PAGES = [(1, "http://a.test/1", SHARED), (2, "http://a.test/2 b\r\nX: y", SHARED), (7, None, SHARED), (3, "u", "short"), (4, "u", "short"),
         (5, "u", None), (6, "u", ""), (None, "u", SHARED), (8, "u", "WARC/1.1\r\n\r\n\x1f\u008b\x08\0" * 40),
         (9, "u", "".join(chr(33 + i * i % 9000) for i in range(300_000))), (7, None, SHARED), (10, "u", SHARED + "\r\n\r\n")]


@pytest.fixture(scope="module")
def archive(spark):
    path = fresh_folder(spark, "archive")
    pages = spark.createDataFrame([(*p, 0, "d") for p in PAGES], "page_id long, url string, html string, size long, digest string")
    warc.write_warc(pages.repartition(3), path)
    return path


@pytest.mark.parametrize("range_bytes", [997, 32 * 2**20])
def test_round_trip_from_any_split(spark, archive, range_bytes):
    got = sorted(map(tuple, warc.read_warc(spark, archive, range_bytes).drop("target_uri").collect()), key=str)
    want = []
    for name, _, html in PAGES:
        data = (html or "").encode()
        other = "urn:page:7" if html == SHARED and name != 7 else None
        want.append((f"urn:page:{'' if name is None else name}", "revisit" if other else "response", other,
                     hashlib.sha1(data).hexdigest(), len(data), None if other else data))
    assert got == sorted(want, key=str)


def test_files_are_plain_gzip_with_one_member_for_each_record(archive):
    texts = [gzip.open(name).read() for name in glob.glob(f"{archive}/part-*")]
    assert sum(t.count(b"WARC-Record-ID: <urn:page:") for t in texts) == len(PAGES)
    assert any(b"WARC-Target-URI: http://a.test/2%20b%0D%0AX:%20y\r\n" in t for t in texts)


def test_large_members_end_in_an_empty_one():
    data = b"WARC/1.1\r\n" + b"x" * 2**24
    member = warc._member(data)
    assert member.endswith(b"\0") and gzip.decompress(member) == data
    assert list(warc.record_texts(io.BytesIO(b"no record " + member + gzip.compress(b"other") + warc._member(b"WARC/1.0")), 0, 2**30)) == [
        data, b"WARC/1.0"]


def test_damage_is_an_error():
    member = bytearray(warc._member(b"WARC/1.1\r\n" + bytes(range(256)) * 9))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.record_texts(io.BytesIO(bytes(member[:-9])), 0, 2**30))


def test_no_pages_give_no_records(spark):
    path = fresh_folder(spark, "archive")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).collect() == []
