"""Files that tasks write to and read from the folder all machines share."""

from __future__ import annotations

import uuid

import pyarrow.fs


def located(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system behind ``uri`` (a plain path, ``file:``, ``hdfs:``, ``s3:``, ...) and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def new_name(folder: str, part: int, ending: str) -> str:
    """A file name that no other attempt at the same task uses.

    A task that is run again after its executor was lost, or twice at the same
    time, writes a file of its own. Only the names that finished tasks report
    count, so a half-written file is never read.
    """
    return f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}{ending}"
