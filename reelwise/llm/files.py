"""Binary file I/O on shared storage, performed directly by tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from reelwise.sources.filesystem import SharedPath


def create_output_dir(spark: SparkSession, path: str) -> SharedPath:
    """Create an output directory. If it is not empty, raise an error instead of clearing it."""
    output_dir = SharedPath(spark, path).qualified()
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on completion, so failed tasks can retry safely."""
    file_system, path = _resolve_uri(uri)
    parent_dir, _, name = path.rpartition("/")
    tmp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(tmp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves paths unescaped and uses the s3a scheme for S3.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
