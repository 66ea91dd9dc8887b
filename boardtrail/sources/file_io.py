"""Byte-level file access from inside tasks, on any store that Arrow can reach.

Most failures are returned as values, so that one bad file does not stop the others of its task.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from pyarrow import fs

_CHUNK_BYTES = 1 << 20


class Digest(NamedTuple):
    """A file's MD5 as object stores report it (base64) and its size, or why it could not be had."""

    md5: str | None = None
    size_bytes: int | None = None
    error: str | None = None


DIGEST_SCHEMA = "md5 string, size_bytes bigint, error string"


class Store:
    """The files below a root URI, addressed by relative path."""

    def __init__(self, root: str):
        if root.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._base = root.removeprefix("file:")
        else:
            self._files, self._base = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )

    def walk(self, path: str) -> Iterator[str]:
        """``path`` itself and every name below it, as far as they exist."""
        top = self._files.get_file_info(self._locate(path))
        if top.type != fs.FileType.NotFound:
            yield path
        if top.type == fs.FileType.Directory:
            for name in self._below(top.path):
                yield path + name.removeprefix(top.path)

    def read(self, path: str) -> tuple[bytes | None, datetime | None]:
        """A file's bytes and when it was written, or None for both if it cannot be read."""
        try:
            with self._open(path) as stream:
                return (
                    stream.read(),
                    self._files.get_file_info(self._locate(path)).mtime,
                )
        except OSError:
            return None, None

    def line_blocks(self, path: str) -> Iterator[bytes]:
        """A file of any size in blocks of whole lines; none if it cannot be opened."""
        try:
            stream = self._open(path)
        except OSError:
            return
        with stream:
            unfinished = b""
            while chunk := stream.read(_CHUNK_BYTES):
                lines, _, unfinished = (unfinished + chunk).rpartition(b"\n")
                yield lines
            yield unfinished

    def read_range(
        self, path: str, offset: int = 0, length: int | None = None
    ) -> bytes:
        """``length`` bytes of a file from ``offset`` on, or all the rest. Unlike ``read``, this raises on failure."""
        with self._files.open_input_file(self._locate(path)) as file:
            file.seek(offset)
            return file.read(length)

    def write(self, path: str, content: bytes) -> None:
        """Write ``content``. Unlike ``put``, this raises on failure."""
        self._publish(self._locate(path), io.BytesIO(content))

    def digest(self, path: str) -> Digest:
        """Checksum a file of any size."""
        md5, size = hashlib.md5(usedforsecurity=False), 0
        try:
            with self._open(path) as stream:
                while chunk := stream.read(_CHUNK_BYTES):
                    md5.update(chunk)
                    size += len(chunk)
        except OSError as error:
            return Digest(error=repr(error))
        return Digest(base64.b64encode(md5.digest()).decode("ascii"), size)

    def put(self, path: str, content: bytes | None) -> Digest:
        """Write ``content`` and return the digest of what the store then holds."""
        if content is None:
            return Digest(error="The file cannot be read")
        return self._receive(path, lambda: io.BytesIO(content))

    def copy_from(self, source: Store, path: str) -> Digest:
        """Stream a file in from ``source`` and return the digest of what this store then holds."""
        return self._receive(path, lambda: source._open(path))

    def _below(self, folder: str) -> Iterator[str]:
        """Arrow gives a listing only as a whole, so a mounted folder is read name by name instead."""
        if not isinstance(self._files, fs.LocalFileSystem):
            yield from (
                entry.path
                for entry in self._files.get_file_info(
                    fs.FileSelector(folder, recursive=True)
                )
            )
            return
        with os.scandir(folder) as entries:
            for entry in entries:
                if not entry.is_symlink() or os.path.exists(entry.path):
                    yield entry.path
                if entry.is_dir():
                    yield from self._below(entry.path)

    def _receive(self, path: str, open_source) -> Digest:
        try:
            with open_source() as source:
                self._publish(self._locate(path), source)
        except OSError as error:
            return Digest(error=repr(error))
        return self.digest(path)

    def _publish(self, target: str, source: BinaryIO) -> None:
        """Write under a name of this attempt's own and rename, so that no reader sees half a file."""
        partial = f"{target}.{uuid.uuid4().hex[:8]}.tmp"
        self._files.create_dir(posixpath.dirname(target))
        with self._files.open_output_stream(partial, compression=None) as sink:
            shutil.copyfileobj(source, sink, _CHUNK_BYTES)
        self._files.move(partial, target)

    def _open(self, path: str) -> BinaryIO:
        return self._files.open_input_stream(self._locate(path), compression=None)

    def _locate(self, path: str) -> str:
        if ".." in path.split("/") or "\0" in path:
            raise PermissionError(f"{path!r} does not name a file inside the folder")
        return f"{self._base}/{path}"
