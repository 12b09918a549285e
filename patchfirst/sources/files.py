"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to an Arrow file system URI, for writing from Python tasks."""
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"


class Folder:
    """A folder whose contents are addressed by relative, slash-separated paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._path_class(path)
        self._system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified = self._system.makeQualified(unqualified)
        self.path: str = qualified.toString()
        self._prefix = qualified.toUri().getPath().rstrip("/") + "/"

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def name_of(self, uri: str) -> str:
        """Convert an encoded file URI reported by Spark to a path relative to this folder."""
        return unquote(urlsplit(uri).path).removeprefix(self._prefix)

    def _at(self, name: str):
        return self._path_class(self.path_of(name))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, or 0 if it is missing."""
        return (
            self._system.getContentSummary(self._at("")).getLength()
            if self.exists()
            else 0
        )

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def make_temporary(self, name: str) -> "Folder":
        """Create a subfolder that is deleted on application exit. It must not already exist."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        self.make(name)
        self._system.deleteOnExit(self._at(name))
        return Folder(self.spark, self.path_of(name))

    def move_in(
        self, source_path: str, name: str, modified_millis: int | None = None
    ) -> None:
        """Move a file or folder on the same file system to ``name``, whose parent must exist."""
        source = self._path_class(source_path)
        if modified_millis is not None:
            self._system.setTimes(source, modified_millis, -1)
        if not self._system.rename(source, self._at(name)):
            raise OSError(f"Cannot move {source_path} to {self.path_of(name)}")

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._system.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str | None:
        """Return the text of a small file, or None if it is missing or empty."""
        return (self.read_bytes(name) or b"").decode() or None

    def matching(self, subfolder: str, pattern: str) -> list[str]:
        """Return the full paths of the entries in a subfolder that match a glob pattern."""
        glob = self._path_class(f"{escape_glob(self.path_of(subfolder))}/{pattern}")
        return [
            status.getPath().toString()
            for status in self._system.globStatus(glob) or []
        ]

    def walk(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and modification time in milliseconds.

        Hidden and empty files are included.
        """
        for status in self._system.listStatus(self._at(prefix)):
            child = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.walk(child + "/")
            else:
                yield child, status.getModificationTime()
