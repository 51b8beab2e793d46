"""Access the cluster's shared storage from inside a Python task."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from airseries.sources import files
from airseries.sources.scratch import new_scratch_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory for task output and return its fully qualified URI."""
    return files.make_folder(spark, new_scratch_path(spark, purpose))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a directory from `create_scratch_dir` and delete it on exit."""
    scratch_dir = create_scratch_dir(spark, purpose)
    filesystem, path = resolve(scratch_dir)
    try:
        yield scratch_dir
    finally:
        filesystem.delete_dir(path)


def write(folder: str, data: bytes) -> str:
    """Write bytes to a new file and return its URI. Unique names keep task attempts from colliding."""
    uri = f"{folder}/{uuid4().hex}"
    filesystem, path = resolve(uri)
    with filesystem.open_output_stream(path) as file:
        file.write(data)
    return uri


def read(uri: str) -> bytes:
    """Read the contents of a file as bytes."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()
