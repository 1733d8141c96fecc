"""Write web pages as WARC archives, deduplicating payloads with revisit records."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2

from reelwise.llm.files import create_file, create_output_dir
from reelwise.llm.rows import join_narrow, store
from reelwise.llm.warc_format import PAGE_ID_FIELD, format_record

MIN_REVISIT_BYTES = 1000

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = False,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the
    highest ``page_id`` is written as a response and the others as revisits of it. Each partition
    becomes one archive in ``path``, which must be new or empty. A ``_SUCCESS`` marker is written
    last.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; spaces,
    control characters and non-ASCII characters in URLs are percent-encoded. A null ``page_id``
    sorts lowest. Duplicate rows produce duplicate records, all responses if they have the highest
    ID. Extra columns are ignored, and empty input produces no archives. A naive ``captured_at`` is
    treated as UTC.
    """
    folder = create_output_dir(pages.sparkSession, path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    by_hash = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    hash_stats = by_hash.agg(
        F.max("page_id").alias("original"), count("*").alias("rows")
    )
    originals = store(hash_stats.filter(col("rows") > 1).drop("rows"))
    utc_time = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write = partial(
        _write_archive, str(folder), f"{utc_time:%Y-%m-%dT%H:%M:%SZ}", compress
    )
    records = join_narrow(hashed_pages, originals, "content", keep_unmatched=True)
    [n_records] = (
        records.mapInArrow(write, "records long").agg(F.sum("records")).first()
    )
    (folder / "_SUCCESS").create_text("")
    return n_records or 0


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    filename = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    encode = partial(gzip.compress, compresslevel=6, mtime=0) if compress else bytes
    n_records = 0
    with create_file(f"{folder}/{filename}") as file:
        file.write(encode(_format_warcinfo_record(filename, date)))
        for page in chain([first_page], pages):
            file.write(encode(_format_page_record(date, **page)))
            n_records += 1
    yield pa.record_batch({"records": [n_records]})


def _format_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: reelwise\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(
    date: str,
    content: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, content, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(date, content, original) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    head = _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
    return format_record(fields, head if is_revisit else head + payload)


def _record_id(*parts: object) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"
