"""File and Kafka streaming sources."""

import math
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.sources.filesystem import SharedPath
from reelwise.sources.inputs import (
    INPUT_SCHEMAS,
    catalog_name,
    conform_to_schema,
    input_path,
)
from reelwise.sources.workspace import Workspace

# Split a backlog into at least this many batches so that a failure does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
MAX_MESSAGES_PER_BATCH = 1_000_000


def file_stream(ws: Workspace, name: str, live: bool = False) -> DataFrame:
    """Read an input table as a file stream.

    A directory or catalog table is monitored for new files. A single file is replayed from a
    multi-file copy, to which each run appends any new rows. A live stream would miss rows added
    after startup, so single-file inputs are rejected in live mode.
    """
    spark = ws.spark
    table = catalog_name(ws.data_dir, name)
    path = _get_table_location(spark, table) if table else input_path(ws.data_dir, name)
    if SharedPath(spark, path).is_file():
        if live:
            raise ValueError(
                f"a live stream needs a folder that files arrive in, not {path}"
            )
        path, table = _sync_replay_folder(ws, name), None
    file_count = len(spark.read.schema(INPUT_SCHEMAS[name]).parquet(path).inputFiles())
    files_per_batch = min(max(file_count // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if table:
        return conform_to_schema(reader.table(table), name)
    schema = spark.read.parquet(path).schema if file_count else INPUT_SCHEMAS[name]
    return conform_to_schema(reader.schema(schema).parquet(path), name)


def message_stream(
    ws: Workspace, kafka_address: str | None = None, live: bool = False
) -> DataFrame:
    """Stream play messages from ``kafka_address`` if given, otherwise from ``watch_messages``."""
    return (
        kafka_stream(ws.spark, kafka_address)
        if kafka_address
        else file_stream(ws, "watch_messages", live)
    )


def kafka_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream play messages from a Kafka topic.

    Requires Spark's Kafka connector. Offsets are stored in the stream's checkpoint.
    """
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**kafka_options(address)).load()
    )


def kafka_options(address: str) -> dict[str, str]:
    """Parse ``host:port,.../topic?option=value&...`` into Kafka connector options.

    The query string can set any option, such as ``kafka.group.id`` or ``startingOffsets``.
    """
    endpoint, _, query_string = address.partition("?")
    servers, _, topic = endpoint.rpartition("/")
    if not servers or not topic:
        raise ValueError(f"expected host:port[,host:port...]/topic: {endpoint!r}")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
    } | dict(parse_qsl(query_string, strict_parsing=True))


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``watch_messages`` schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("shard"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def _get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table]).collect()
    location = {row.col_name: row.data_type for row in details}.get("Location")
    if not location:
        raise ValueError(f"{table} has no files of its own, so it cannot be streamed")
    return location


def _sync_replay_folder(ws: Workspace, name: str) -> str:
    """Append missing input rows to the replay copy. This also completes an interrupted sync."""
    path = f"{ws.out_dir}/replay/{name}"
    missing_df = ws.read(name)
    if SharedPath(ws.spark, path).exists():
        missing_df = missing_df.exceptAll(
            ws.spark.read.schema(missing_df.schema).parquet(path)
        )
    SharedPath(ws.spark, path).make_folder()
    if row_count := missing_df.count():
        rows_per_file = math.ceil(row_count / BACKLOG_BATCHES)
        missing_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, mode="append"
        )
    return path
