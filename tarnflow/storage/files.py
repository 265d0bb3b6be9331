"""Minimal file system operations for any Hadoop-compatible store, including object stores."""

from __future__ import annotations

import itertools
import json
import os
import posixpath
import re
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# URI schemes on which a rename or an upload, respectively, fails if the destination already exists.
_EXCLUSIVE_RENAME_SCHEMES = frozenset(
    ["abfs", "abfss", "hdfs", "o3fs", "ofs", "swebhdfs", "viewfs", "webhdfs"]
)
_EXCLUSIVE_UPLOAD_SCHEMES = frozenset(["gs"])
_CONDITIONAL_UPLOAD_OPTION = "fs.option.create.conditional.overwrite"

# Generated names end with this ID and a counter, so the process can identify the folders it created.
_PROCESS_ID = uuid4().hex[:24]
_OWN_NAME = re.compile(_PROCESS_ID + "[0-9a-f]{8}")
_name_counter = itertools.count()


class UnsafeStoreError(RuntimeError):
    """The store does not support safe concurrent writes."""


def generate_unique_name(prefix: str = "") -> str:
    """Generate a unique name for a folder that this process may later delete."""
    return f"{prefix}{_PROCESS_ID}{next(_name_counter):08x}"


def is_own(path: str) -> bool:
    """Return whether the path's basename came from `generate_unique_name` in this process."""
    return bool(_OWN_NAME.search(posixpath.basename(path)))


def verbatim(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class FileStore:
    """Access to paths, file sizes and small JSON records. Data files are only written by Spark jobs and never moved."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path(location)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the path without its scheme and host, URI-encoded as in `_metadata.file_path`."""
        return self._path(path).toUri().getRawPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def discard(self, folder: str, part: str = "") -> None:
        """Delete a folder, or its subpath `part`, only if this process named the folder with `generate_unique_name`."""
        if is_own(folder):
            self._fs.delete(self._path(posixpath.join(folder, part)), True)

    def read_json(self, path: str) -> dict[str, Any]:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_once(self, path: str, record: dict[str, Any]) -> bool:
        """Write a record as a single-line JSON file if absent. Return whether the file now contains this record.

        Readers never see a partial file. Object store uploads are already atomic. File systems expose
        files during the write, so there a temporary file is written first and then linked or renamed into place.
        """
        content = json.dumps(record).encode()
        scheme = self._fs.getUri().getScheme()
        temp_path = f"{posixpath.dirname(path)}/{generate_unique_name('_draft-')}"
        try:
            if scheme == "file":
                local_path = Path(self._path(temp_path).toUri().getPath())
                local_path.parent.mkdir(parents=True, exist_ok=True)
                local_path.write_bytes(content)
                os.link(local_path, local_path.with_name(posixpath.basename(path)))
            elif scheme in _EXCLUSIVE_RENAME_SCHEMES:
                self._upload(temp_path, content)
                self._fs.rename(self._path(temp_path), self._path(path))
            else:
                self._upload(path, content)
        except Exception:
            if not self.exists(path):
                raise
        finally:
            self.discard(temp_path)
        return self.read_json(path) == json.loads(content)

    def require_exclusive_create(self) -> None:
        """Raise `UnsafeStoreError` if two concurrent `create_once` calls could both succeed on this store."""
        scheme = self._fs.getUri().getScheme()
        is_safe_scheme = scheme in {
            "file",
            *_EXCLUSIVE_RENAME_SCHEMES,
            *_EXCLUSIVE_UPLOAD_SCHEMES,
        }
        if not is_safe_scheme and not self._fs.hasPathCapability(
            self._location, _CONDITIONAL_UPLOAD_OPTION
        ):
            raise UnsafeStoreError(
                f"{scheme} has no conditional uploads, so run one writer at a time"
            )

    def _upload(self, path: str, content: bytes) -> None:
        builder = self._fs.createFile(self._path(path)).recursive().overwrite(False)
        stream = builder.opt(_CONDITIONAL_UPLOAD_OPTION, "true").build()
        try:
            stream.write(content)
        finally:
            stream.close()
