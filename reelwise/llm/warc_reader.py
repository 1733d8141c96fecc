"""Read WARC archives in parallel splits, with verified record boundaries.

A payload can contain arbitrary bytes, even a nested archive, so record boundaries cannot be
determined from a split alone. Each task therefore lists every candidate record with the offset of
its successor. The valid records are those on the chain starting at offset 0. Pointer jumping finds
them: first within each split, to get each candidate's exit offset, then across a file's splits.
"""

import gzip
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.llm import warc_format
from reelwise.llm.arrays import batch_by_size, to_single_row_list
from reelwise.llm.files import open_file
from reelwise.llm.rows import store
from reelwise.operators.groups import repartition_for_fan_out, prepare_for_skew_join

SPLIT_BYTES = 8 << 20

_READ_AHEAD_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_INVALID_OFFSET = -1
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain ends before the end of the file."""


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read each record of the ``.warc`` and ``.warc.gz`` files in a directory exactly once.

    The columns are ``path``, ``offset``, ``fields`` (keyed by lowercase name), ``http_head`` and
    ``payload``, plus ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``page_id``
    extracted from the fields. A record may span multiple splits. Missing fields are null, and an
    empty directory or file produces no rows. A corrupt file raises ``CorruptArchiveError`` unless
    ``salvage`` is set, in which case the records before the corruption are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where(col("length") > 0).select(
        "path", "length", explode(starts).alias("start")
    )
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
    candidates = repartition_for_fan_out(splits, "path", "start").mapInArrow(
        _list_candidates,
        "path string, length long, start long, stop long, "
        "offsets array<long>, successors array<long>, exits array<long>",
    )
    candidates = store(candidates)
    entries = _find_split_entries(candidates)
    if not salvage:
        _validate_archives_complete(candidates, entries)
    verified = candidates.drop("exits").join(entries.drop("exit"), ["path", "start"])
    records = repartition_for_fan_out(verified, "path", "start").mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    fields = col("fields")
    return records.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields[warc_format.PAGE_ID_FIELD.lower()].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Return responses and revisits, filling each revisit's ``columns`` from its original response.

    ``original_page_id`` is that response's ``page_id``. If the response is missing, both
    ``original_page_id`` and ``columns`` are null.
    """
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *columns,
    )
    revisits = records.where(col("record_type") == "revisit").drop(*columns)
    originals = prepare_for_skew_join(originals.dropDuplicates(["refers_to"]))
    resolved = revisits.join(originals, "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_split_entries(candidates: DataFrame) -> DataFrame:
    """Find the offsets at which the valid record chain enters and exits each split.

    Each iteration marks the targets of reachable candidates as reachable, then doubles the
    distance of every pointer.
    """
    pairs = inline(arrays_zip("offsets", "exits")).alias("entry", "exit")
    edges = candidates.select("path", "start", pairs)
    targets = edges.select(
        "path", explode(array("exit", lit(0))).alias("entry")
    ).distinct()
    edges = edges.join(targets, ["path", "entry"], "left_semi")
    edges = store(
        edges.withColumns({"jump": col("exit"), "reached": col("entry") == 0})
    )
    [max_splits] = candidates.groupBy("path").count().agg(F.max("count")).first()
    for _ in range(((max_splits or 1) - 1).bit_length()):
        reachable = (
            edges.select("path", "jump", "reached")
            .toDF("path", "entry", "hit")
            .where("hit")
        )
        next_jumps = edges.select("path", "entry", "jump").toDF(
            "path", "jump", "further"
        )
        joined = edges.join(reachable, ["path", "entry"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        updates = {
            "jump": coalesce("further", "jump"),
            "reached": coalesce("hit", "reached"),
        }
        edges = store(joined.withColumns(updates).select(*edges.columns))
    return edges.where("reached").select("path", "start", "entry", "exit")


def _validate_archives_complete(candidates: DataFrame, entries: DataFrame) -> None:
    files = candidates.where(col("start") == 0).select(
        "path", col("length").alias("exit")
    )
    corrupt_files = files.join(entries, ["path", "exit"], "left_anti")
    n_corrupt, example_path = corrupt_files.agg(count("*"), F.min("path")).first()
    if n_corrupt:
        raise CorruptArchiveError(
            f"{n_corrupt} archives are cut short or damaged, such as {example_path}"
        )


@contextmanager
def _open_split(split: dict) -> Iterator[warc_format.RangeReader]:
    """Yield a reader that buffers the split in one request and fetches later bytes on demand."""
    start, length = split["start"], split["length"]
    with open_file(split["path"]) as file:
        buffer = file.read_at(
            min(split["stop"] + _READ_AHEAD_BYTES, length) - start, start
        )

        def read(size: int, offset: int) -> bytes:
            stop = min(offset + size, length)
            if stop <= max(offset, start + len(buffer)):
                return buffer[offset - start : stop - start]
            return file.read_at(stop - offset, offset)

        yield read


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        magic, find_successor = warc_format.PLAIN_MAGIC, warc_format.plain_successor
        if split["path"].endswith(".gz"):
            magic, find_successor = warc_format.GZIP_MAGIC, warc_format.gzip_successor
        with _open_split(split) as read:
            data = read(split["stop"] - split["start"] + len(magic) - 1, split["start"])
            magic_offsets = (
                split["start"] + match.start()
                for match in re.finditer(re.escape(magic), data)
            )
            edges = [
                (offset, end)
                for offset in magic_offsets
                if (end := find_successor(read, offset))
            ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        tails, _ = _jump_pointers(offsets, successors)
        exits = np.where(
            successors[tails] >= split["stop"], successors[tails], _INVALID_OFFSET
        )
        array_columns = {"offsets": offsets, "successors": successors, "exits": exits}
        yield pa.record_batch(
            {name: [value] for name, value in split.items()}
            | {
                name: to_single_row_list(values)
                for name, values in array_columns.items()
            }
        )


def _jump_pointers(
    offsets: np.ndarray, successors: np.ndarray, entry: int = _INVALID_OFFSET
) -> tuple[np.ndarray, np.ndarray]:
    """Run pointer jumping within a split.

    Return the index of the last candidate in each candidate's chain, and a mask of the candidates
    reachable from ``entry``.
    """
    has_next = np.isin(successors, offsets)
    pointers = np.where(
        has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in batch.to_pylist())
    records = (record for split in splits for record in _read_verified_records(split))
    for rows in batch_by_size(
        records, lambda record: 1024 + len(record["payload"]), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_verified_records(split: dict) -> Iterator[dict]:
    offsets = np.array(split["offsets"])
    successors = np.array(split["successors"])
    _, reachable = _jump_pointers(offsets, successors, split["entry"])
    decode = gzip.decompress if split["path"].endswith(".gz") else bytes
    with _open_split(split) as read:
        for offset, end in zip(
            offsets[reachable].tolist(), successors[reachable].tolist()
        ):
            fields, payload = warc_format.parse_record(
                decode(read(end - offset, offset))
            )
            head = None
            if fields.get("content-type", "").startswith("application/http"):
                head, _, payload = payload.partition(b"\r\n\r\n")
            yield dict(
                zip(
                    _RECORD_SCHEMA.names, (split["path"], offset, fields, head, payload)
                )
            )
