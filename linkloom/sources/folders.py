"""Folder operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class HadoopFolder:
    """A folder on the Hadoop file system resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder has the success marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def contains(self, other: HadoopFolder) -> bool:
        return f"{other.path}/".startswith(f"{self.path}/")

    def subfolders(self) -> list[str]:
        """Return the sorted names of non-hidden subfolders."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def listing(self) -> list[tuple[str, int]]:
        """Recursively list non-hidden files as sorted (relative path, size in bytes) pairs."""
        files = []
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if name.startswith((".", "_")):
                continue
            if entry.isDirectory():
                files += [
                    (f"{name}/{path}", size) for path, size in (self / name).listing()
                ]
            else:
                files.append((name, entry.getLen()))
        return sorted(files)

    def write_text(self, name: str, text: str) -> None:
        """Create a small file inside this folder. An existing file is never overwritten."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopFolder) -> None:
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders the caller created in this run."""
        self._fs.delete(self._path, True)
