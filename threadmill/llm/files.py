"""Reading and writing binary files on shared storage from inside Spark tasks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Spark writes local URIs with one slash, Arrow reads them with three.
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def open_output(uri: str) -> pa.NativeFile:
    """A new file to write; missing folders are created."""
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    """A file to read from any position."""
    system, path = _locate(uri)
    return system.open_input_file(path)
