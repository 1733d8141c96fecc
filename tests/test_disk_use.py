"""Tests for the disk usage of job output and shuffle files."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import Table


def test_writes_are_compressed_and_clean_up_shuffle_files(spark, tmp_path):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    for write_fn in (materialize, Table(spark, str(tmp_path)).replace):
        stored_df = write_fn(
            spark.range(1000).groupBy((col("id") % 7).alias("rest")).count()
        )
        footer = pq.read_metadata(stored_df.inputFiles()[0].removeprefix("file://"))
        assert footer.row_group(0).column(0).compression == "ZSTD"
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
