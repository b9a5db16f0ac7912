"""File operations missing from the DataFrame API, for any Hadoop-compatible file system.

Spark's readers skip ``_SUCCESS`` markers and empty files, so these are looked up through Hadoop's
``FileSystem``. This is the only module that accesses the JVM directly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
HIDDEN_PREFIXES = ("_", ".")


def join(root: str, *parts: object) -> str:
    return "/".join([str(root).rstrip("/"), *map(str, parts)])


def child_path(root: str, name: str) -> str:
    """Return the path of folder ``name`` directly under ``root``, rejecting path traversal."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a folder name")
    return join(root, name)


def name_of(path: str, from_end: int = 1) -> str:
    """Return a path component counted from the end: 1 is the basename, 2 its parent, and so on."""
    return [part for part in path.split("/") if part][-from_end]


def is_hidden(path: str) -> bool:
    """Return whether the file name has a hidden prefix, meaning readers should skip it."""
    return name_of(path).startswith(HIDDEN_PREFIXES)


def literal(path: str) -> str:
    """Escape glob metacharacters so Hadoop globs and Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in file listings."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_empty_file(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.create(hadoop_path).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. ``target`` must not already exist."""
    src = resolve(spark, source)
    dst = resolve(spark, target)
    _get_hadoop_class(spark, "FileUtil").copy(
        *src, *dst, False, False, src[0].getConf()
    )


def _list_entries(spark: SparkSession, folders: Sequence[str], name_pattern: str):
    """List matching direct children of ``folders``. Unlike a glob, this handles any entry name."""
    if not folders:
        return ()
    filesystem, _ = resolve(spark, folders[0])
    path_class = _get_hadoop_class(spark, "Path")
    paths = spark.sparkContext._gateway.new_array(path_class, len(folders))
    for index, folder in enumerate(folders):
        paths[index] = path_class(folder)
    return filesystem.listStatus(
        paths, _get_hadoop_class(spark, "GlobFilter")(name_pattern)
    )


def list_files(
    spark: SparkSession, folders: Sequence[str], name_pattern: str
) -> list[str]:
    """Return the paths of matching files directly under ``folders``, sorted by code point."""
    statuses = _list_entries(spark, folders, name_pattern)
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def glob_subfolders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the direct subfolders of folders matching a glob, without recursing."""

    def get_folder_paths(statuses) -> list[str]:
        return [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]

    return get_folder_paths(
        _list_entries(spark, get_folder_paths(_glob_statuses(spark, pattern)), "*")
    )


def _glob_statuses(spark: SparkSession, pattern: str):
    filesystem, path = resolve(spark, pattern)
    return filesystem.globStatus(path) or ()


def has_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of files matching a glob, sorted by code point."""
    statuses = _glob_statuses(spark, pattern)
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the path of each file matching a glob to its modification time in epoch milliseconds."""
    files = (status for status in _glob_statuses(spark, pattern) if status.isFile())
    return {
        status.getPath().toString(): status.getModificationTime() for status in files
    }


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders directly under ``parent``."""
    return sorted(map(name_of, glob_subfolders(spark, literal(parent))))


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
    return bool(glob_files(spark, join(literal(folder), SUCCESS_MARKER)))


def list_finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders under ``parent`` that have a ``_SUCCESS`` marker."""
    markers = glob_files(spark, join(literal(parent), "*", SUCCESS_MARKER))
    return [name_of(marker, 2) for marker in markers]
