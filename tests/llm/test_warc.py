import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from stockflow.llm.warc import (
    REVISIT_PROFILE,
    parse_records,
    read_archives,
    read_warc_files,
    write_archives,
)
from tests.comparison import assert_same_rows

# Synthetic test pages. One payload and one URL contain text that mimics WARC record headers.
_EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (1, "http://a.example/1", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/ü\r\nWARC-Type: resource", ""),
    (4, "http://b.example/a", _EMBEDDED_WARC_HEADER),
    (4, "http://b.example/b", _EMBEDDED_WARC_HEADER),
    (-5, "http://c.example/", "long " * 500_000),
    (7, "http://a.example/7", "<p>same</p>"),
]


def _make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*", "1 AS digest", "2 AS record", "3 AS payload", "4 AS original"
    )


def _read_warc_records(warc_dir) -> list[tuple[dict, bytes]]:
    streams = (
        io.BytesIO(gzip.decompress(path.read_bytes()))
        for path in warc_dir.glob("*.warc.gz")
    )
    return [record for stream in streams for record in parse_records(stream)]


@pytest.mark.parametrize(
    ("least", "refers_to"),
    [
        (0, [7, None, 7, 7, 3, None, 4, None, None, None]),
        (12, [None] * 6 + [4, None, None, None]),
    ],
)
def test_round_trip_resolves_revisit_records(spark, tmp_path, least, refers_to):
    write_archives(_make_pages_df(spark, _PAGES), str(tmp_path / "warc"), least)
    result_df = read_archives(spark, str(tmp_path / "warc"), with_payload=True)

    expected = []
    for (page_id, _, html), original_id in zip(_PAGES, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                "revisit" if original_id else "response",
                original_id,
                digest,
                len(payload),
                payload,
            )
        )
    assert_same_rows(result_df.drop("url", "record_id").collect(), expected)


def test_rewrite_deduplicates_payloads_and_regenerates_headers(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", "<p>hot</p>") for page_id in range(200)
    ]
    write_archives(
        _make_pages_df(spark, rows), str(tmp_path / "plain"), min_payload_bytes=100
    )
    reloaded_df = read_archives(
        spark, str(tmp_path / "plain"), with_payload=True
    ).withColumnRenamed("payload", "html")
    write_archives(
        reloaded_df,
        str(tmp_path / "merged"),
        written_at=datetime(2026, 1, 2, tzinfo=UTC),
    )

    before = _read_warc_records(tmp_path / "plain")
    after = _read_warc_records(tmp_path / "merged")
    (response,) = (headers for headers, block in after if b"hot" in block)
    revisits = [headers for headers, _ in after if headers["warc-type"] == "revisit"]
    assert (
        len(revisits) == 199 and response["warc-target-uri"] == "http://a.example/199"
    )
    assert {
        (revisit["warc-refers-to"], revisit["warc-profile"]) for revisit in revisits
    } == {(response["warc-record-id"], REVISIT_PROFILE)}
    assert {headers["warc-date"] for headers, _ in after} == {"2026-01-02T00:00:00Z"}
    assert len({headers["warc-record-id"] for headers, _ in before + after}) == len(
        before + after
    )


def test_orphaned_revisit_stays_unresolved_and_truncated_record_raises(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\nContent-Length: 2\r\n\r\nxy\r\n\r\n"
    (tmp_path / "lone.warc").write_bytes(record)
    (row,) = read_warc_files(
        spark.createDataFrame([((tmp_path / "lone.warc").as_uri(),)], "uri string")
    ).collect()

    assert (row.record_type, row.payload_digest, row.payload_bytes, row.refers_to) == (
        "revisit",
        "ABC",
        None,
        None,
    )
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(io.BytesIO(record[:-5])))


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_archives(_make_pages_df(spark, []), str(tmp_path / "warc")).isEmpty()
    assert read_archives(spark, str(tmp_path / "warc")).collect() == []
