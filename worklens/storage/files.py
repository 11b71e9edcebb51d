"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the non-hidden entries of a subfolder, or return an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    def read_json(self, name: str):
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document) -> None:
        """Write a new JSON file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()

    def reserve(self, parent: str = "", label: str = "") -> ManagedFolder:
        """Return a uniquely named subfolder that cannot collide with another run's."""
        return ManagedFolder(self, f"{parent}/{label}{uuid.uuid4().hex}".lstrip("/"))


class ManagedFolder:
    """A folder created by this run. The library never deletes any other folders."""

    def __init__(self, parent: Folder, name: str):
        self._parent, self.name = parent, name

    @property
    def path(self) -> str:
        return f"{self._parent.path}/{self.name}"

    def remove(self) -> None:
        self._parent._files.delete(self._parent._at(self.name), True)

    def remove_at_exit(self) -> None:
        self._parent._files.mkdirs(self._parent._at(self.name))
        self._parent._files.deleteOnExit(self._parent._at(self.name))

    def claim(self, name: str) -> bool:
        """Rename this folder to `name` and return True. If `name` exists, delete this folder and return False."""
        parent = self._parent
        renamed = parent._files.rename(parent._at(self.name), parent._at(name))
        # Renaming onto an existing folder either fails or moves this one inside it.
        nested_path = f"{name}/{self.name.rpartition('/')[2]}"
        if renamed and not parent.has(nested_path):
            return True
        if not renamed and not parent.has(name):
            raise OSError(f"could not rename {self.path} to {name}")
        self.name = nested_path if renamed else self.name
        self.remove()
        return False


class Journal:
    """A small versioned JSON document. Each version is committed atomically."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        self._number: int | None = None
        self._document = None

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version number and document, or (0, None) before the first commit."""
        cached_version = self._number
        version = (
            max(map(int, self._folder.names(self._name)), default=0)
            if cached_version is None
            else cached_version
        )
        while self._folder.has(self._version(version + 1)):
            version += 1
        document = self._document
        if version and version != cached_version:
            document = self._folder.read_json(f"{self._version(version)}/document.json")
        self._document, self._number = document, version
        return version, document

    def update(self, update_fn: Callable[[int, dict | None], dict | None]) -> bool:
        """Apply `update_fn` to the latest version and commit the result as a new version, unless it is None.

        Uses optimistic concurrency: on a version conflict, the update is retried against the new latest version.
        """
        while True:
            version, document = self.latest()
            updated_document = update_fn(version, document)
            if updated_document is None:
                return False
            staging_folder = self._folder.reserve(self._name, "_draft-")
            self._folder.write_json(
                f"{staging_folder.name}/document.json", updated_document
            )
            if staging_folder.claim(self._version(version + 1)):
                return True

    def _version(self, version: int) -> str:
        return f"{self._name}/{version:010d}"
