"""File system helpers for the sinks, compatible with any file system Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory whose entries are committed by atomic rename."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of the directory or its `subdir`; empty if it is missing."""
        root = self._hadoop_path(f"{self.path}/{subdir}")
        if not self._fs.exists(root):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(root))

    def parquet_rows(self, name: str) -> int:
        """Read the row count from a Parquet file's footer without running a Spark job."""
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        file = input_file_cls.fromPath(
            self._hadoop_path(f"{self.path}/{name}"), self._fs.getConf()
        )
        with closing(reader_cls.open(file)) as reader:
            return reader.getRecordCount()

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new hidden staging path and delete any uncommitted data on exit."""
        path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    def publish(self, staging_path: str, name: str) -> None:
        """Commit `staging_path` by renaming it to `name`, which must not exist yet."""
        target = self._hadoop_path(f"{self.path}/{name}")
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(staging_path), target
        ):
            raise OSError(f"could not publish {staging_path} as {name}")

    def remember(self, name: str, text: str) -> str:
        """Write a short string to `name` if the file is absent, and return the stored value."""
        file_path = self._hadoop_path(f"{self.path}/{name}")
        if not self._fs.exists(file_path):
            with self.draft() as staging_path:
                with closing(
                    self._fs.create(self._hadoop_path(staging_path))
                ) as stream:
                    stream.writeUTF(text)
                self.publish(staging_path, name)
        with closing(self._fs.open(file_path)) as stream:
            return stream.readUTF()
