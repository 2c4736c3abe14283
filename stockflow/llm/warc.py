"""Read and write web archives (WARC 1.1) with payload deduplication.

Only headers are shuffled by payload digest. One page per digest is written as a `response`, and its duplicates
as `revisit` records that refer to it. A folder contains gzip files with one member per record, and a Parquet
`manifest`. Only files in the manifest are valid; a lost executor may leave orphan files behind.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, octet_length

from stockflow.llm.runtime import (
    SLICE_BYTES,
    read_manifest,
    map_partitions,
    resolve_new_folder_uri,
    open_file,
    slices,
    store,
    task_file,
    working_space,
)
from stockflow.operators.joins import join_skewed

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 31
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORD_COLUMNS = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    written_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder. Return the manifest.

    Payloads of at least `min_payload_bytes` are deduplicated: the page with the largest id becomes the response and
    the others become revisits. All records get new ids and the date `written_at`, which defaults to now. `html` may
    be binary, so pages read from other archives can be rewritten.

    Null html becomes an empty payload, and payloads are never truncated. A null URL becomes `about:blank`, and invalid
    URI characters are percent-encoded. Null ids rank lowest, ties are broken by the larger URL, and duplicate rows
    produce identical records. Other columns are ignored. Empty input produces no archive files.
    """
    spark = pages.sparkSession
    uri = resolve_new_folder_uri(spark, folder)
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), 'about:blank') AS url",
        "coalesce(binary(html), X'') AS payload",
    )
    pages = pages.selectExpr("*", "unhex(sha1(payload)) AS digest")
    pages = pages.selectExpr(
        "*", "unhex(md5(to_json(struct(page_id, url, digest)))) AS record"
    )
    with working_space():
        eligible = pages.filter(octet_length("payload") >= min_payload_bytes)
        headers = store(eligible.drop("payload"), "warc-headers")
        originals = headers.groupBy("digest").agg(
            expr("max(struct(page_id, url, record)) AS original")
        )
        revisits = join_skewed(headers, originals, ["digest"]).filter(
            "record != original.record"
        )
        revisits = store(
            revisits.select("record", "original").distinct(), "warc-revisits"
        )

        write_partition = partial(
            _write_file, folder_uri=uri, date=date, run=uuid.uuid4()
        )
        files = map_partitions(
            pages.join(revisits, "record", "left"),
            write_partition,
            "file string, n_records long",
        )
        files.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read the pages in a folder written by `write_archives`. See `read_warc_files` for the schema."""
    return read_warc_files(read_manifest(spark, folder), with_payload)


def read_warc_files(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per response or revisit record in the plain or gzip files listed in the `uri` column.

    The columns are `page_id`, `url`, `record_id`, `record_type`, and the `payload_bytes` and `payload_digest`
    (base32 SHA-1) of the full payload; `with_payload` adds the payload itself. A revisit takes its payload columns
    from the referenced response, whose page id is in `refers_to`. If that response is missing or has a different
    digest, the revisit keeps its declared digest and the other resolved columns are null. Corrupt files raise an error.
    """
    read_partition = partial(_read_files, with_payload=with_payload)
    records = store(
        map_partitions(files.select("uri"), read_partition, _RECORD_COLUMNS),
        "warc-records",
    )
    payload_columns = ["payload_bytes", *["payload"] * with_payload]
    responses = records.filter("record_type = 'response'")
    join_keys = ["refers_to_record", "payload_digest"]
    originals = responses.select(
        "record_id", "payload_digest", "page_id", *payload_columns
    ).toDF(*join_keys, "refers_to", *payload_columns)
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    resolved = join_skewed(
        revisits, originals.dropDuplicates(join_keys), join_keys, "left"
    )
    columns = [
        "page_id",
        "url",
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        *payload_columns,
    ]
    return (
        responses.withColumn("refers_to", lit(None).cast("long"))
        .select(columns)
        .union(resolved.select(columns))
    )


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read directly from its offset."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _build_page_record(page: dict, date: str, run: uuid.UUID) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(run, page['record']).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header %= len(page["payload"])
    if not original:
        return _record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{uuid.uuid5(run, original['record']).urn}>",
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _record(fields | revisit_fields, http_header)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str, run: uuid.UUID
) -> Iterator[list]:
    pages = (
        page
        for batch in batches
        for chunk in slices(batch, "payload")
        for page in chunk.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    n_records = 0
    with task_file(folder_uri, TaskContext.get().partitionId(), ".warc.gz") as (
        filename,
        stream,
    ):
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        stream.write(
            _record(
                warcinfo_fields,
                b"software: stockflow\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for page in chain([first_page], pages):
            stream.write(_build_page_record(page, date, run))
            n_records += 1
    yield [[filename], [n_records]]


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    if fields["warc-type"] == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        payload_values = (digest, len(payload), payload if with_payload else None)
    else:
        payload_values = (
            fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None,
            None,
            None,
        )
    page_id = fields.get("warc-page-id", "")
    header_values = (
        fields.get(name)
        for name in ("warc-target-uri", "warc-record-id", "warc-type", "warc-refers-to")
    )
    return (
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        *header_values,
        *payload_values,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payload: bool
) -> Iterator[list]:
    rows, batch_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(uri), SLICE_BYTES) as stream:
            for fields, block in parse_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block, with_payload))
                    batch_bytes += len(block) + sum(map(len, fields.values()))
                if batch_bytes >= 8 * SLICE_BYTES:
                    yield list(map(list, zip(*rows)))
                    rows, batch_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))
