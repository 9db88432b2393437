"""Files that tasks write and read themselves, on any store that pyarrow reaches."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    parsed = urlparse(path)
    if parsed.scheme in ("s3a", "s3n"):  # Spark's names for S3
        parsed = parsed._replace(scheme="s3")
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(use_mmap=True), parsed.path
    return pafs.FileSystem.from_uri(parsed.geturl())
