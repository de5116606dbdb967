import gzip
import json
import zlib
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from cuadre.llm import warc
from cuadre.llm.queries import archived_pages
from cuadre.storage import Folder
from tests.llm.corpora import row_multiset, with_conflicting_columns

LARGE, SMALL = "é" * 500, "é" * 499 + "x"


def record(record_type, block):
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(block),
        block,
    )


def test_pages_round_trip_with_large_duplicate_payloads_as_revisits(
    strained, corpus_dir, sample_rows
):
    cases = [
        (9001, "https://a.example/", LARGE, 9003),
        (9001, "https://a.example/", LARGE, 9003),
        (None, "https://a.example/\r\nWARC-Type: x", LARGE, 9003),
        (9003, None, LARGE, None),
        (9003, None, LARGE, None),
        (9001, "https://b.example/ñ", SMALL, None),
        (9005, "", SMALL, None),
        (9006, "u", None, None),
        (9007, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00", None),
        (9008, "u", "<p>long</p>" * 300_000, None),
        *((*page, None) for page in sample_rows["pages"]),
    ]
    expected = Counter()
    for page_id, _, html, refers_to in cases:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected[
            page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to
        ] += 1
    result = archived_pages(strained, corpus_dir(pages=[case[:3] for case in cases]))
    assert row_multiset(result.drop("url"), "*") == expected


def test_extra_page_columns_are_ignored(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "a b", LARGE), (2, None, LARGE)], "page_id int, url string, html string"
    )
    streams, archives = (
        Folder(spark, str(tmp_path / name)) for name in ("streams", "archives")
    )
    warc.write_pages(
        with_conflicting_columns(pages, "payload", "digest", "refers_to"),
        streams,
        datetime(2024, 1, 1, tzinfo=UTC),
    )
    warc.normalise_archives(streams, archives)
    expected = [(1, "a%20b", 2, b""), (2, "about:blank", None, LARGE.encode())]
    assert row_multiset(
        warc.read_pages(archives), "page_id", "url", "refers_to", "payload"
    ) == Counter(expected)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    blocks = {
        b"warcinfo": b"software: test",
        b"resource": bytes(range(256)) * 9000,
        b"metadata": b"",
    }
    records = [record(record_type, block) for record_type, block in blocks.items()]
    source = tmp_path / "raw files"
    target = tmp_path / "by record"
    source.mkdir()
    (source / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        (written,) = warc.normalise_archives(
            Folder(spark, str(source)), Folder(spark, str(target))
        ).collect()
    assert sorted(path.name for path in target.iterdir()) == [
        written.archive,
        written.archive + warc.INDEX_SUFFIX,
    ]

    data = (target / written.archive).read_bytes()
    index = [
        json.loads(line)
        for line in (target / (written.archive + warc.INDEX_SUFFIX))
        .read_text()
        .splitlines()
    ]
    assert [
        zlib.decompress(data[entry["offset"] :][: entry["length"]], 31)
        for entry in index
    ] == records
    assert gzip.decompress(data) == b"".join(records)

    folder = Folder(spark, str(target))
    (fetched,) = warc.read_records(
        folder, warc.read_index(folder).filter("record_type = 'warcinfo'")
    ).collect()
    assert fetched.payload == b"software: test"


@pytest.mark.parametrize(
    "content",
    [record(b"resource", b"abcdef")[:-7], b"<html>", b"WARC/1.1\r\nA: x\r\n\r\n"],
)
def test_corrupt_archive_raises_and_is_not_published(spark, tmp_path, content):
    # The archives are synthetic and deliberately corrupted.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "crawl.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="record"):
        warc.normalise_archives(
            Folder(spark, str(tmp_path / "raw")), Folder(spark, str(tmp_path / "out"))
        )
    assert not list((tmp_path / "out").glob("*.gz*"))
