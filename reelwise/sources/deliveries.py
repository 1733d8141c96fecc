"""Read raw text files with line numbers that are stable across deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    floor,
    monotonically_increasing_id,
    nullif,
    substring_index,
    xxhash64,
)

from reelwise.operators.groups import number_rows, prepare_for_skew_join
from reelwise.sources.lease import lease
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import Table

# Checksums are computed in chunks of this many lines to spread a large file across tasks.
LINES_PER_CHUNK = 500_000

_LINE_KEY_COLUMNS = ["file", "position", "checksum"]


def read_delivered_lines(
    spark: SparkSession,
    path: str,
    ledger: Table,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read the text files in a directory as ``line_no`` and ``line_text``.

    A line is keyed by file name, position and a running checksum of the file up to that line. A
    redelivered or appended file therefore keeps its numbers in ``ledger``, while a different file
    with the same name does not. New lines are numbered after all existing ones, ordered by file
    name and position.
    """
    lines = materialize(
        _with_checksums(_read_lines_with_positions(spark, path), lines_per_chunk)
    )
    with lease(ledger.folder / "_lease"):
        new_keys, next_line_no = lines.select(*_LINE_KEY_COLUMNS), 0
        if ledger.exists():
            existing = ledger.read()
            new_keys, next_line_no = (
                new_keys.join(existing, _LINE_KEY_COLUMNS, "left_anti"),
                existing.count(),
            )
        numbered = number_rows(new_keys, ["file", "position"], "line_no")
        ledger.append(numbered.withColumn("line_no", col("line_no") + next_line_no))
    return lines.join(ledger.read(), _LINE_KEY_COLUMNS).select("line_no", "line_text")


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    dir_name = path.rstrip("/").rpartition("/")[2]
    relative_path = substring_index("_metadata.file_path", f"/{dir_name}/", -1)
    # Fall back to the file name if the path is a single file or the directory name is URL-encoded.
    file_name = coalesce(
        nullif(relative_path, "_metadata.file_path"), "_metadata.file_name"
    )
    lines = spark.read.text(path).select(
        file_name.alias("file"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered = number_rows(lines, ["file", "file_block_start", "read_order"], "number")
    file_offsets = prepare_for_skew_join(
        numbered.groupBy("file").agg(F.min("number").alias("first"))
    )
    position = (col("number") - col("first")).alias("position")
    return numbered.join(file_offsets, "file").select("file", position, "line_text")


def _with_checksums(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    lines = lines.withColumn("stretch", floor(col("position") / lines_per_chunk))
    chunk_keys = ["file", "stretch"]
    xor_hash = bit_xor(xxhash64("position", "line_text"))
    running_xor = bit_xor("own").over(Window.partitionBy("file").orderBy("stretch"))
    chunk_checksums = lines.groupBy(*chunk_keys).agg(xor_hash.alias("own"))
    prefix_checksums = chunk_checksums.select(
        *chunk_keys, running_xor.bitwiseXOR(col("own")).alias("earlier")
    )
    in_chunk_xor = xor_hash.over(Window.partitionBy(*chunk_keys).orderBy("position"))
    checksum = in_chunk_xor.bitwiseXOR(col("earlier")).alias("checksum")
    return lines.join(prefix_checksums, chunk_keys).select(
        "file", "position", checksum, "line_text"
    )
