"""Manage small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. It does not need to exist before the first write."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def subfolders(self, name: str = "") -> list[str]:
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._path(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def modified_at(self, name: str) -> float:
        """Return the file's modification time in epoch seconds."""
        return self._files.getFileStatus(self._path(name)).getModificationTime() / 1000

    def read(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        with closing(self._files.create(self._path(name), True)) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, name: str, new_name: str) -> bool:
        return self._files.rename(self._path(name), self._path(new_name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a path, creating missing parent folders. Raise OSError if the rename fails."""
        self._files.mkdirs(self._path(new_name).getParent())
        if not self.rename(name, new_name):
            raise OSError(f"cannot move {name} to {new_name} in {self.location}")

    def claim(self, subfolder: str, file_name: str, text: str) -> bool:
        """Atomically create a subfolder containing one file; return False if it already exists.

        Only one concurrent caller succeeds: a folder renamed onto an existing one ends up nested
        inside it, whereas a renamed file would silently overwrite the existing one.
        """
        if self.exists(subfolder):
            return False
        parent = subfolder.rpartition("/")[0]
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self.write(f"{parent}/{staging_dir}/{file_name}", text)
        renamed = self.rename(f"{parent}/{staging_dir}", subfolder)
        return renamed and not self.exists(f"{subfolder}/{staging_dir}")

    def last_number(self, name_format: str) -> int:
        """Return the highest number among entries numbered 1, 2, 3, ..., or 0 if there are none.

        Uses exponential search to avoid listing the folder.
        """
        highest, step = 0, 1
        while step:
            if self.exists(name_format.format(highest + step)):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest
