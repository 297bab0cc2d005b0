"""File-system operations through Hadoop's FileSystem API.

Spark writes folders of part files; naming files, committing markers and
listing folders happen here, on the Spark driver, and touch only metadata. The
Hadoop API works the same for local paths, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileStore:
    """Thin helper over ``org.apache.hadoop.fs.FileSystem`` for one path's file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def local_path(self, path: str) -> str | None:
        """``path`` as Python opens it, if it lies on a mounted file system."""
        scheme, _, rest = self.qualify(path).partition(":")
        return rest if scheme == "file" else None

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list(self, path: str) -> list[str]:
        """Full paths of the entries directly under ``path`` (empty if it does not exist)."""
        if not self.exists(path):
            return []
        return [s.getPath().toString() for s in self._fs.listStatus(self._path(path))]

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._path(path)).isDirectory())

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, replacing it. Used for commit markers."""
        out = self._fs.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def replace(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, replacing a file already there."""
        src, dst = self._path(source), self._path(target)
        if self._fs.exists(dst):
            self._fs.delete(dst, False)
        if not self._fs.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")

    def remove_own_folder(self, path: str) -> None:
        """Delete a staging folder that the calling job created in this run."""
        self._fs.delete(self._path(path), True)
