"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(uri)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [f"{self.uri}/{entry.getPath().getName()}" for entry in entries]

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes when files under this path are added or rewritten."""
        summary = self._fs.getContentSummary(self._path)
        mtime = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{mtime}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a UTF-8 file, failing if a best-effort check finds that it already exists."""
        temp_path = self._hadoop_path(self._path.getParent(), f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} has been created by another job.")

    def move_to(self, uri: str) -> None:
        """Move this file or directory to ``uri``, which must not already exist."""
        target = self._hadoop_path(uri)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(
                f"{self.uri} could not be moved to {uri}; another job may be writing there."
            )

    def remove(self) -> None:
        """Recursively delete a directory. Use only on randomly named ones that the caller created in this run."""
        self._fs.delete(self._path, True)


class TemporaryDirectory(SharedPath):
    """A new, randomly named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
