"""Archives written and read back, and salvaged after deliberate damage."""

import base64
import gzip
import hashlib
import random

from fieldops.llm import warc

PAGES = [(5, "http://a", "<p>ü</p>"), (2, "http://b\n", "<p>ü</p>"), (7, "http://c", "WARC/1.1\r\n\r\nx"),
         (8, None, None), (9, "http://d", ""), (None, "http://e", "<p>ü</p>"), (2, "http://b", "<p>ü</p>")]


def test_round_trip(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.archived_pages(df).collect()}

    def row(i, html, first=None):
        data = html.encode()
        return (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "revisit" if first else "response", first)
    assert got == {row(5, "<p>ü</p>", 2), row(2, "<p>ü</p>"), row(7, PAGES[2][2]), row(8, ""), row(9, "", 8),
                   row(None, "<p>ü</p>", 2)}
    assert warc.archived_pages(df.limit(0)).count() == 0


def _record(i):
    body = b"payload %d" % i
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nWARC-Payload-Digest: sha1:%s\r\n"
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (i, digest, len(body), body))


def test_damaged_records_are_skipped_and_logged():
    records = [_record(i) for i in range(6)]
    for pack in (bytes, gzip.compress):
        parts = [pack(r) for r in records]
        at = len(parts[2]) - 9 if pack is bytes else len(parts[2]) // 2  # a byte of the payload, or of all
        hurt = parts[2][:at] + b"?" + parts[2][at + 1:]
        data = b"junk" + b"".join([*parts[:2], hurt, *parts[3:5], parts[5][:-20]])
        items = list(warc.salvage(data))
        assert [i["record_id"] for i in items if "problem" not in i] == ["<0>", "<1>", "<3>", "<4>"]
        gaps = [(i["offset"], i["length"]) for i in items if "problem" in i]
        assert gaps == [(0, 4), (4 + len(parts[0] + parts[1]), len(hurt)), (len(data) - len(parts[5]) + 20, len(parts[5]) - 20)]
        assert sum(i["length"] for i in items) == len(data)


def _read(data):
    items = list(warc.salvage(data))
    return [int(i["record_id"][1:-1]) for i in items if "problem" not in i], [i for i in items if "problem" in i]


def test_a_large_member_gives_what_it_holds_before_its_fault():
    records = [_record(i) for i in range(5000)]
    whole = gzip.compress(b"".join(records))
    assert _read(whole) == (list(range(5000)), [])
    got, gaps = _read(whole[:-1000])
    assert 4000 < len(got) < 5000 and got == list(range(len(got))) and len(gaps) == 1
    # Only the checksum is wrong: all records are there, and the member is reported.
    got, gaps = _read(whole[:-8] + b"????" + whole[-4:])
    assert got == list(range(5000)) and len(gaps) == 1
    # Cut short, and followed by a sound member.
    got, gaps = _read(whole[:len(whole) // 2] + gzip.compress(_record(7)))
    assert got[-1] == 7 and got[:-1] == list(range(len(got) - 1)) and len(got) > 2000


def test_plain_records_and_members_may_be_mixed():
    a, b, c = (_record(i) for i in range(3))
    assert _read(gzip.compress(a) + b + gzip.compress(c)) == ([0, 1, 2], [])
    assert _read(a + gzip.compress(b + c) + a) == ([0, 1, 2, 0], [])
    got, gaps = _read(b"\x1f\x8b\x08" + a + b + c)
    assert got == [0, 1, 2] and [(g["offset"], g["length"]) for g in gaps] == [(0, 3)]
    assert _read(b"") == ([], []) and len(_read(b"junk")[1]) == 1


def test_records_longer_than_a_piece_and_damage_between_pieces():
    rng = random.Random(3)
    long = rng.randbytes(300_000)
    big = b"WARC/1.1\r\nWARC-Record-ID: <9>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(long), long)
    junk = b"x" * 200_000
    wrong = big.replace(b"Content-Length: 3", b"Content-Length: 9")
    got, gaps = _read(gzip.compress(_record(1) + big + junk + _record(2) + wrong + _record(3)))
    assert got == [1, 9, 2, 3] and len(gaps) == 2


def test_files_are_read_by_spark(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(_record(1)) + gzip.compress(_record(2))[:-12])
    (tmp_path / "b.warc").write_bytes(_record(3))
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert {(r.record_id, bytes(r.payload), r.verified) for r in rows if r.problem is None} >= {
        ("<1>", b"payload 1", True), ("<3>", b"payload 3", True)}
    assert [r.path.rsplit("/")[-1] for r in rows if r.problem] == ["a.warc.gz"]
