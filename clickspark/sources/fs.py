"""File-system access for Python tasks (record files), local or remote URIs."""

from __future__ import annotations


def filesystem_and_path(path: str):
    """A pyarrow file system and the path within it, for local paths or URIs."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local.rstrip("/") or "/"
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs, inner.rstrip("/")
    return pafs.LocalFileSystem(), path.rstrip("/") or "/"
