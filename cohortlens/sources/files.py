"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme, so it resolves the same in any session."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return b"".join(read_chunks(spark, path)).decode()


@contextmanager
def creating(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden temporary path for a file or folder, and rename it to ``name`` on success."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    yield temp_path
    fs, final_path = _resolve_path(spark, f"{folder}/{name}")
    if fs.exists(final_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], final_path
    ):
        raise FileExistsError(f"{folder}/{name} was created by another writer")


def create_text_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    with creating(spark, folder, name) as temp_path:
        fs, hadoop_path = _resolve_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_chunks(spark: SparkSession, path: str, size: int = 1 << 20) -> Iterator[bytes]:
    """Yield a file's contents in chunks of at most ``size`` bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        while chunk := stream.readNBytes(size):
            yield bytes(chunk)


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate files into a temporary file, then rename it to ``path``, overwriting any file."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs, final_path = _resolve_path(spark, qualify_path(spark, path))
    temp_path = hadoop.fs.Path(final_path.getParent(), f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _resolve_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, hadoop_conf, False
                )
    rename_enum = getattr(hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop.fs.FileContext.getFileContext(final_path.toUri(), hadoop_conf).rename(
        temp_path, final_path, options
    )


def allocate_folder(parent: str) -> str:
    """Return a unique folder path, not yet created, and register it as owned by this process."""
    _own_folders.add(folder := f"{parent}/{uuid.uuid4().hex}")
    return folder


def list_owned_folders(parent: str) -> set[str]:
    """Return the folders in ``parent`` from :func:`allocate_folder` that have not been removed."""
    return {
        folder for folder in _own_folders.copy() if folder.rpartition("/")[0] == parent
    }


def remove_owned_folder(
    spark: SparkSession, folder: str, child: str | None = None
) -> None:
    """Delete a folder from :func:`allocate_folder`, or one of its children.

    Raises ``PermissionError`` for any other path.
    """
    if folder not in _own_folders or (child and child not in list_names(spark, folder)):
        raise PermissionError(f"{folder} was not made by this process")
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{child}" if child else folder)
    fs.delete(hadoop_path, True)
    if not child:
        _own_folders.remove(folder)
