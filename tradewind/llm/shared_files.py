"""Binary files on the storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path inside it (``file:/x`` works too)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def make_folder(path: str) -> None:
    system, inner = locate(path)
    system.create_dir(inner, recursive=True)


def read_bytes(path: str) -> bytes:
    system, inner = locate(path)
    with system.open_input_file(inner) as file:
        return file.read()


def write_bytes(path: str, data: bytes) -> None:
    system, inner = locate(path)
    with system.open_output_stream(inner) as file:
        file.write(data)
