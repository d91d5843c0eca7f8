"""Plain binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``, ...)."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


def write_whole(folder: str, name: str, chunks) -> None:
    """Write one file so that readers only ever see it complete.

    A repeated or speculative task writes under a name of its own and then
    renames it, so the last complete attempt wins and all attempts are equal.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    own = f"{root}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(own, f"{root}/{name}")
