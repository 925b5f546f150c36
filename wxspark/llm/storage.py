"""Files that tasks read and write in shared folders, on any file system Arrow knows."""

from __future__ import annotations

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a plain path or URI."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.FileSystem.from_uri(path)) if "://" in path else (fs.LocalFileSystem(), path)


def read_range(path: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` on."""
    system, name = locate(path)
    with system.open_input_file(name) as source:
        return source.read_at(length, offset)
