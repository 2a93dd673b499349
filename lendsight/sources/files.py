"""File system utilities for local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Metadata and temporary files that Spark and this library write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc")
_OUTPUT_MARKER = "_LENDSIGHT_"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+-.*|\w+=.*")


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders matching a path or glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    return len(_glob(spark, pattern)) > 0


def qualify_path(spark: SparkSession, path_str: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = _get_filesystem_and_path(spark, path_str)
    return file_system.makeQualified(path).toString()


def touch_file(spark: SparkSession, path_str: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _get_filesystem_and_path(spark, path_str)
    file_system.createNewFile(path)


def list_hidden_files(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """List matching paths that Spark skips as hidden, excluding metadata and marker files."""
    paths = {
        path for pattern in patterns for path in list_matching_paths(spark, pattern)
    }
    names_by_path = {path: path.rpartition("/")[2] for path in sorted(paths)}
    return [
        path
        for path, name in names_by_path.items()
        if name[0] in "._"
        and not (
            _METADATA_FILE_PATTERN.fullmatch(name) or name.startswith(_OUTPUT_MARKER)
        )
    ]


def require_replaceable(
    spark: SparkSession, folder: str, kind: str, input_paths: Iterable[str] = ()
) -> None:
    """Raise ``FileExistsError`` unless the folder is safe to overwrite.

    It must not overlap an input path or contain anything but previous output of the same ``kind``.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)
    output_path = _normalize_path(qualify_path(spark, folder))
    for input_path in map(_normalize_path, input_paths):
        if input_path.startswith(output_path) or output_path.startswith(input_path):
            raise FileExistsError(
                f"the output {folder} overlaps the input {input_path}"
            )
    if not file_system.exists(path):
        return

    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    names = {
        child_path.rpartition("/")[2]
        for child_path in list_matching_paths(spark, f"{escaped_folder}/*")
    }
    unexpected_names = {
        name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name)
    }
    if _OUTPUT_MARKER + kind in names:
        unexpected_names -= {
            _OUTPUT_MARKER + kind,
            *filter(_SPARK_OUTPUT_PATTERN.fullmatch, names),
        }
    if unexpected_names or file_system.getFileStatus(path).isFile():
        raise FileExistsError(
            f"{folder} holds something other than the {kind} of an earlier run"
        )


def mark_output(spark: SparkSession, folder: str, kind: str) -> None:
    """Write a marker file recording the kind of output in a folder."""
    touch_file(spark, f"{folder}/{_OUTPUT_MARKER}{kind}")


@contextmanager
def replacing(rows: DataFrame, folder: str, kind: str) -> Iterator[DataFrameWriter]:
    """Yield a writer that only overwrites previous output of the same ``kind``.

    The output marker is written even if the write fails, so that a retry passes validation.
    """
    require_replaceable(
        rows.sparkSession, folder, kind, map(unquote, rows.inputFiles())
    )
    try:
        yield rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
    finally:
        mark_output(rows.sparkSession, folder, kind)


def new_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
    folder = _generate_unique_path(parent)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = _generate_unique_path(parent)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _generate_unique_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/lendsight-{uuid.uuid4().hex}"


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return file_system.globStatus(path) or ()


def _normalize_path(path: str) -> str:
    return re.sub("/+", "/", f"{path}/")


def _get_filesystem_and_path(spark: SparkSession, path_str: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
