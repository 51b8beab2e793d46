"""File system helpers for any Hadoop URI, covering operations that Spark's I/O API lacks."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    return sorted(entry.getPath().getName() for entry in entries)


def exists(spark: SparkSession, target: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, target)
    return fs.exists(path)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, file)
    input_stream = fs.open(path)
    try:
        return input_stream.readAllBytes().decode()
    finally:
        input_stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, file)
    output_stream = fs.create(path, False)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def concatenate(
    spark: SparkSession,
    parts: Sequence[str],
    target: str,
    header: str = "",
    footer: str = "",
) -> None:
    """Concatenate part files into one file, streaming them through a fixed-size buffer.

    The output is staged next to the target and renamed, so a crash leaves an existing file intact.
    """
    fs, path = _get_filesystem_and_path(spark, target)
    staging_path = path.suffix(f".unfinished-{uuid.uuid4().hex}")
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    output_stream = fs.create(staging_path)
    try:
        output_stream.write(header.encode())
        for part in parts:
            part_fs, part_path = _get_filesystem_and_path(spark, part)
            input_stream = part_fs.open(part_path)
            try:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
            finally:
                input_stream.close()
        output_stream.write(footer.encode())
    finally:
        output_stream.close()
    _rename_with_overwrite(
        spark, fs.makeQualified(staging_path), fs.makeQualified(path)
    )


def _rename_with_overwrite(
    spark: SparkSession, source: JavaObject, target: JavaObject
) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


def _get_filesystem_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
