"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.session import eager_shuffle_cleanup
from reelwise.sources.filesystem import SharedPath

# Keyword lists and vectors repeat at distances beyond Snappy's compression window.
COMPRESSION = "zstd"

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='reelwise-')}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        checkpoint_dir = SharedPath(spark, checkpoint_folder(spark))
        _application_folders[sc] = str(checkpoint_dir.temporary_child("reelwise"))
    return f"{_application_folders[sc]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back to avoid recomputation.

    This truncates the lineage and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins downstream.
    """
    return _copy_to_parquet(
        rows, scratch_path(rows.sparkSession), read_as or rows.schema
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files after use. Intended for long-running jobs."""
    path = scratch_path(rows.sparkSession)
    yield _copy_to_parquet(rows, path, rows.schema)
    SharedPath(rows.sparkSession, path).remove()


def _copy_to_parquet(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(schema).parquet(path)
