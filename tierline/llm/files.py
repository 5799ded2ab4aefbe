"""Binary files that tasks write to and read from any shared file system, named by URI."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def create(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """A new file under ``folder`` with a name of its own, so a repeated task clobbers nothing.

    Only files that the job's written manifest lists count; those of lost attempts don't.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def open_file(uri: str) -> pa.NativeFile:
    system, path = FileSystem.from_uri(uri)
    return system.open_input_stream(path)


def as_uri(folder: str) -> str:
    return folder if ":/" in folder else f"file://{folder}"
