"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# An empty marker file flags a folder as committed; the label file describes its contents.
COMMIT_MARKER = "_COMMITTED"
_LABEL_FILE = "_LABEL"


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file at this path."""
        return self._files.getFileStatus(self._location).getLen()

    def head(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of the file at this path."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a hidden staging subfolder and delete any unpublished contents on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._files.delete(staging._location, True)

    def publish_as(self, target: Folder, label: str = "") -> None:
        """Move this folder to ``target``, which must not exist, then write the commit marker.

        On object stores a rename is a non-atomic copy, so only the marker commits the write.
        """
        if label:
            (self / _LABEL_FILE)._create(label.encode())
        self._files.mkdirs(target._location.getParent())
        # If a concurrent writer creates the target first, Hadoop nests this folder inside it.
        nested_folder = target / self._location.getName()
        if (
            target.exists()
            or not self._files.rename(self._location, target._location)
            or nested_folder.exists()
        ):
            raise FileExistsError(
                f"could not publish {target.path}; is another run writing it?"
            )
        (target / COMMIT_MARKER)._create(b"")

    def published(self) -> list[str]:
        """Return the names of the subfolders that have a commit marker."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        pattern = Folder(self.spark, f"{escaped_path}/*/{COMMIT_MARKER}")._location
        markers = self._files.globStatus(pattern) or []
        return [marker.getPath().getParent().getName() for marker in markers]

    def label(self) -> str:
        """Return the label this folder was published with, or an empty string."""
        label_file = self / _LABEL_FILE
        return label_file.head(1024).decode() if label_file.exists() else ""

    def _create(self, content: bytes) -> None:
        with closing(self._files.create(self._location, False)) as stream:
            stream.write(bytearray(content))
