"""Input table schemas, readers and schema validation."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from reelwise.sources.filesystem import SharedPath

CATALOG_PREFIX = "catalog:"

CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string, written_at timestamp"

INPUT_SCHEMAS = {
    "item_info": (
        "item_id bigint, create_date string, air_date string, title string, item_name string, "
        "description string, keywords string, focus string, length_s bigint, "
        "content_model string, area string, lang string, quality string, is_3d string"
    ),
    "user_action": "sn string, item_id bigint, duration bigint, action_time string",
    "user_info": "sn string, province string, city string",
    "watch_messages": "msg_offset bigint, shard bigint, sent_at timestamp, payload string",
    "profile_cells": CELL_SCHEMA,
    "similar_cells": CELL_SCHEMA,
    "recall_cells": CELL_SCHEMA,
    "text_lines": "line_no bigint, feed string, line_text string",
    "app_views": (
        "label string, device_id string, app_id string, screen string, en_name string, "
        "ch_name string, author string, sversion string, mnc string, event_local_time string, "
        "ui_entry string, designer string, is_safe int, icon_count int, update_time string, "
        "stars double, comment_num int, font string, price int, file_size int, "
        "ischarge smallint, dlnum int"
    ),
    "app_downloads": "device_id string, app_list string, device_name string, pay_ability string",
    "lexicon": "entry string, kind string",
    "word_model": "word string, embedding array<float>",
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class SchemaMismatchError(ValueError):
    """Raised when an input column is missing or has an unexpected type."""


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def catalog_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name if ``data_dir`` is ``catalog:<database>``, else ``None``."""
    in_catalog = data_dir.startswith(CATALOG_PREFIX)
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}" if in_catalog else None


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    if table := catalog_name(data_dir, name):
        return spark.catalog.tableExists(table)
    parquet_exists = SharedPath(spark, input_path(data_dir, name)).exists()
    return parquet_exists or _is_mllib_model(spark, data_dir, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate ``<data_dir>/<name>.parquet``, or a table in ``catalog:<database>``.

    An MLlib Word2Vec model saved at ``<data_dir>/word_model`` takes precedence over that table.
    """
    if table := catalog_name(data_dir, name):
        return conform_to_schema(spark.table(table), name)
    if _is_mllib_model(spark, data_dir, name):
        vectors = spark.read.parquet(f"{data_dir}/{name}/data")
        return conform_to_schema(vectors.withColumnRenamed("vector", "embedding"), name)
    return conform_to_schema(spark.read.parquet(input_path(data_dir, name)), name)


def fingerprint_files(df: DataFrame) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading any data."""
    files = [unquote(file) for file in df.inputFiles()]
    paths = files if len(files) == 1 else {file.rpartition("/")[0] for file in files}
    listings = (SharedPath(df.sparkSession, path).file_states() for path in paths)
    entries = sorted(entry for listing in listings for entry in listing.items())
    return hashlib.sha256(repr(entries).encode()).hexdigest()


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Enforce the expected schema, casting any integer width and reading NTZ timestamps as UTC."""
    actual_types = dict(df.dtypes)
    columns: list[Column | str] = []
    errors = []
    for column, expected in map(str.split, INPUT_SCHEMAS[name].split(", ")):
        actual = actual_types.get(column, "missing")
        if actual == expected:
            columns.append(column)
        elif {actual, expected} <= _INTEGER_TYPES:
            columns.append(col(column).cast(expected))
        elif (actual, expected) == ("timestamp_ntz", "timestamp"):
            columns.append(concat(column, lit("Z")).cast(expected).alias(column))
        else:
            errors.append(f"{column} is {actual}, expected {expected}")
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df.select(*columns)


def _is_mllib_model(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        name == "word_model"
        and SharedPath(spark, f"{data_dir}/{name}/metadata").exists()
    )
