"""Helpers for small files and directories on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

CAN_CONCATENATE = "fs.capability.paths.concat"


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def normalised(spark: SparkSession, path: str) -> str:
    """Return the path with duplicate and trailing slashes removed and `..` segments resolved."""
    return _path_class(spark)(path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raises `FileExistsError` if the path exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory hidden from readers of `parent`, and delete it recursively on exit."""
    path = f"{parent}/_draft-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. Raises `FileExistsError` if the target exists."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_folder(
    spark: SparkSession, finished: str, target: str, superseded: str
) -> None:
    """Move `finished` to the published path `target`, backing up any existing directory to `superseded`.

    If the move fails, the backup is restored. The swap is not atomic: `target` is missing between the two renames.
    """
    target_exists = exists(spark, target)
    if target_exists:
        rename(spark, target, superseded)
    try:
        rename(spark, finished, target)
    except BaseException:
        if target_exists:
            rename(spark, superseded, target)
        raise


def concatenate(spark: SparkSession, pieces: Sequence[str], target: str) -> None:
    """Concatenate non-empty files into a new file in the same directory. The source files may be deleted.

    HDFS relinks their blocks without copying data. On file systems without native concat support, the raw bytes are
    streamed through a small buffer.
    """
    file_system, target_path = resolve_hadoop_path(spark, target)
    source_paths = spark.sparkContext._gateway.new_array(
        _path_class(spark), len(pieces)
    )
    source_paths[:] = [_path_class(spark)(path) for path in pieces]
    if file_system.hasPathCapability(target_path, CAN_CONCATENATE):
        file_system.create(target_path, False).close()
        file_system.concat(target_path, source_paths)
        return
    with closing(file_system.create(target_path, False)) as output_stream:
        for source in source_paths:
            with closing(file_system.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=1, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, returning None if it is missing or was left empty by an interrupted write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return json.loads(content) if content else None
