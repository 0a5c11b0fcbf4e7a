"""Binary files that tasks write to, and read from, a folder all executors share.

A task writes under a new name each time it runs and reports that name. The
reported names are stored as a table, so files of failed attempts are never
read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    if re.match(r"[a-z][a-z0-9+.-]*:", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def new_file(uri: str, suffix: str):
    """An output stream for a new file in ``uri``, and the file's URI."""
    store, path = open_folder(uri)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return store.open_output_stream(f"{path}/{name}", compression=None), f"{uri.rstrip('/')}/{name}"


def read_file(uri: str):
    """A seekable input for a file written before."""
    store, path = open_folder(uri)
    return store.open_input_file(path)
