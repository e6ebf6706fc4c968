"""File system helpers that accept the same URIs as Spark, for use on the driver and the executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(//[^/]*)?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def get_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location. On executors, use `resolve_location` instead."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark uses for a location, so it resolves identically on every node."""
    filesystem, path = get_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified location to a PyArrow file system and the path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[uri]
    return filesystem, root.rstrip("/") + path


def exists(location: str) -> bool:
    filesystem, path = resolve_location(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def entries(folder: str, recursive: bool = False) -> list[tuple[str, fs.FileInfo]]:
    """List a folder as (relative path, file info) pairs. Return an empty list if the folder does not exist."""
    filesystem, path = resolve_location(folder)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [(entry.path.removeprefix(path).lstrip("/"), entry) for entry in file_infos]


def supports_atomic_rename(filesystem: fs.FileSystem) -> bool:
    """Return whether renames are cheap and atomic. Object stores rename by copying, but their writes are atomic."""
    return filesystem.type_name in ("local", "hdfs")


def create_folder(location: str) -> None:
    filesystem, path = resolve_location(location)
    filesystem.create_dir(path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file to read its raw bytes, without inferring compression from the extension."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_stream(path, compression=None)


def open_file_at(location: str, offset: int) -> pa.NativeFile:
    """Open a file to read its raw bytes and seek to `offset`."""
    filesystem, path = resolve_location(location)
    file = filesystem.open_input_file(path)
    file.seek(offset)
    return file


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries and speculative execution are safe."""
    filesystem, path = resolve_location(location)
    folder = path.rpartition("/")[0]
    staging_path = path
    if supports_atomic_rename(filesystem):
        filesystem.create_dir(folder)
        staging_path = f"{folder}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    if staging_path != path:
        filesystem.move(staging_path, path)


def move(source: str, target: str) -> None:
    """Rename a file or folder within its file system."""
    filesystem, source_path = resolve_location(source)
    target_path = resolve_location(target)[1]
    filesystem.create_dir(target_path.rpartition("/")[0])
    filesystem.move(source_path, target_path)
