"""Directory operations on any file system that Spark is configured for."""

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def without_globbing(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTER.sub(lambda match: "\\" + match[0], path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@dataclass(frozen=True, order=True)
class Entry:
    """A file or subdirectory. ``size`` is in bytes and only meaningful for files."""

    name: str
    is_folder: bool
    size: int

    @property
    def is_hidden(self) -> bool:
        return is_hidden(self.name)


class Folder:
    """Listing, renaming and small text file I/O under a root directory. Never deletes anything."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        path = self._path_class(str(root))
        self.hadoop_settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = path.getFileSystem(self.hadoop_settings)
        self.root: str = self._fs.makeQualified(path).toString().removesuffix("/")

    def path(self, name: str = "") -> str:
        """Return the fully qualified path of ``name`` under the root."""
        return f"{self.root}/{name}"

    @property
    def depth(self) -> int:
        """The number of slash-separated segments in the fully qualified root path."""
        return self.root.count("/") + 1

    def name_of(self, url: str) -> str:
        """Convert a percent-encoded URL, as reported by Spark, to a path relative to the root."""
        return unquote(url.replace(":///", ":/", 1).split("/", self.depth)[-1])

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self.hadoop_path(name))

    def entries(self, subfolder: str = "") -> list[Entry]:
        """List direct children sorted by name, or an empty list if the directory does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
            for status in self._fs.listStatus(self.hadoop_path(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of the non-hidden files in a subdirectory."""
        return sum(entry.size for entry in self.entries(name) if not entry.is_hidden)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self.hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self.hadoop_path(source), destination):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self.hadoop_path(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def starts_with(self, name: str, prefix: bytes) -> bool:
        stream = self._fs.open(self.hadoop_path(name))
        try:
            return all(stream.read() == byte for byte in prefix)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self.hadoop_path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self.hadoop_path(name))

    def hadoop_path(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
