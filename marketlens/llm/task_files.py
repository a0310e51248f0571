"""Task-side file I/O for a directory that is accessible to all executors."""

import contextlib
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def to_local_path(location: str) -> str | None:
    """Return the absolute path of a location on the local filesystem, or None for a remote URI."""
    if location.startswith("file:"):
        return re.sub("^file:(//[^/]*)?", "", location)
    return None if re.match(r"[\w+.-]+://", location) else os.path.abspath(location)


def to_absolute_location(location: str) -> str:
    """Normalize a path or URI so that it does not depend on the working directory."""
    return (to_local_path(location) or location).rstrip("/")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(location)
    return filesystem.open_input_file(path)


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a unique file name and an output stream. The file is renamed to that name only once fully written.

    Names are never reused, so a retried or speculative task cannot corrupt a file that another attempt reported.
    """
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(
        f"{path}/{name}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream
    filesystem.move(f"{path}/{name}.open", f"{path}/{name}")


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    if path := to_local_path(location):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
