"""Files that tasks write beside Spark's own: one file per task in a shared folder, listed in a manifest.

A task that runs again, or twice at once, writes a new file under a new name. Only the files
that the manifest lists count, and the manifest is a Parquet table, which Spark commits once
per task; files of failed attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def address(path: str) -> str:
    """``path`` as the file library spells it, which knows some stores by other names than Spark does."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if colon and scheme == "dbfs":
        # Workers see this store as a mounted folder.
        return f"/dbfs/{rest.lstrip('/')}"
    return path


def new_shard(folder: str, suffix: str) -> tuple[int, str, object]:
    """(task number, path, open binary stream) of a new file in ``folder``, for the running task."""
    task = TaskContext.get().partitionId()
    path = f"{folder}/part-{task:07d}-{uuid.uuid4().hex}{suffix}"
    system, name = fs.FileSystem.from_uri(address(path))
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return task, path, system.open_output_stream(name, compression=None)


def open_shard(path: str):
    """Random-access reader of a file written by ``new_shard``."""
    system, name = fs.FileSystem.from_uri(address(path))
    return system.open_input_file(name)
