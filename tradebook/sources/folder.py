"""Directory listing and small JSON file I/O on any file system that Spark can write to."""

import copy
import json
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`Folder.uri` to a PyArrow file system and path, for use on executors."""
    return fs.FileSystem.from_uri(str(uri).replace("s3a://", "s3://", 1))


class Folder:
    """A folder accessed through the session's Hadoop configuration. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, subpath: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{subpath}"
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI as Spark resolves it, so tasks can access the folder without a session."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        path = self._hadoop_path(self.path)
        if not self._fs.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def paths(self) -> list[str]:
        """Return the path of each entry in :meth:`names`."""
        return [f"{self.path}/{name}" for name in self.names()]

    def partition_values(self) -> list[str]:
        """Return the partition values from the ``column=value`` subfolder names."""
        return [name.partition("=")[2] for name in self.names() if "=" in name]

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write ``content`` to a new JSON file."""
        self.write_text(name, json.dumps(content, indent=2))

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a hidden temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry into ``target``, raising ``FileExistsError`` if the destination exists."""
        destination = target._child(new_name)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target.path}/{new_name}")
        target.create()
        if not self._fs.rename(self._child(name), destination):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
