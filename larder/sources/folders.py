"""File system helpers and completion markers. This module never deletes files."""

from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's readers skip files whose name starts with an underscore.
_FINISHED = "_FINISHED"

# Matches the files and directories left by a complete or partial Spark write.
_SPARK_OUTPUT = "{_SUCCESS,_temporary,part-*,*=*}"

# These options stop Hadoop from writing a checksum file for every file on a mounted file system.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return the path or glob pattern, or raise FileNotFoundError if nothing matches."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"The input does not exist: {pattern}")
    return pattern


def require_replaceable(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it is new, empty or holds Spark output; else raise FileExistsError.

    Spark clears a directory when overwriting it, so a mistyped path could delete unrelated files.
    """
    has_content = is_file(spark, folder) or exists(spark, f"{folder}/*")
    if has_content and not exists(spark, f"{folder}/{_SPARK_OUTPUT}"):
        raise FileExistsError(
            f"The output path holds something other than job output: {folder}"
        )
    return folder


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or []) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def fingerprint_listing(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under ``path`` is added, removed or rewritten."""
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (
        _files(spark, path).select(F.hex(F.coalesce(fingerprint, F.lit(0)))).first()[0]
    )


def mark_finished(spark: SparkSession, folder: str, stamp: str = "") -> None:
    """Write a completion marker to ``folder``. Overwriting the directory removes the marker."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{folder}/{_FINISHED}{stamp}"
    )
    file_system.create(hadoop_path).close()


def list_completed_folders(
    spark: SparkSession, pattern: str, stamp: str = ""
) -> list[str]:
    """Return the sorted directories matching ``pattern`` with a completion marker for ``stamp``."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{_FINISHED}{stamp}")
    ]


def list_completion_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the ``stamp`` suffix of each completion marker in ``folder``."""
    return [
        marker.rpartition(_FINISHED)[2]
        for marker in glob_paths(spark, f"{folder}/{_FINISHED}*")
    ]


def has_completion_marker(spark: SparkSession, folder: str, stamp: str = "") -> bool:
    """Return whether ``folder`` has a completion marker for ``stamp``."""
    return exists(spark, f"{folder}/{_FINISHED}{stamp}")


def write_once(
    spark: SparkSession, folder: str, write: Callable[[str], None], stamp: str = ""
) -> bool:
    """Overwrite ``folder`` via ``write`` unless marked complete; return whether it was written."""
    if has_completion_marker(spark, folder, stamp):
        return False
    write(folder)
    mark_finished(spark, folder, stamp)
    return True


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return one row per file. Files are only opened if ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
