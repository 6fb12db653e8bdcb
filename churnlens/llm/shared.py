"""What operators share: files of their own format in the common folder, and steps that leave no shuffle files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each step once the step has ended.

    For steps whose results are written or collected, so that disks hold the
    files of one step at a time and not of all.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``: a local path, or a URI that PyArrow can open."""
    if re.match(r"file:/(?!/)", uri):
        uri = "file://" + uri[5:]
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write one new file below ``folder``, which is made if it is missing."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}", compression=None) as file:
        file.write(data)


def read_file(folder: str, name: str) -> bytes:
    """All bytes of one file below ``folder``."""
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/{name}", compression=None) as file:
        return file.read()
