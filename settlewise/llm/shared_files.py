"""Files that tasks write and read below a shared folder, by any scheme that Arrow knows."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a plain path or file: URI is a mounted folder, read by memory map."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create(uri: str) -> pa.NativeFile:
    """A new file for writing; missing folders are made."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    system, path = locate(uri)
    return system.open_input_file(path)
