"""Binary files that tasks read and write on a shared file system or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _locate(location: str) -> tuple[FileSystem, str]:
    uri = f"file:{location}" if location.startswith("/") else location
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def open_file(location: str) -> pa.NativeFile:
    """Open a file, named by an absolute path or a URI, for reading at any offset."""
    file_system, path = _locate(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, however often its task is attempted."""
    file_system, path = _locate(location)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    draft = f"{folder}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)
