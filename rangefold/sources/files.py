"""File operations missing from the DataFrame API, using Spark's Hadoop file system."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORD_FILENAME = "record.json"
# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(self._root, name)

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._root)

    def parquet_files(self) -> list[str]:
        """Recursively list the URLs of the data files Spark discovers, without opening them."""
        scan = self._spark.read.schema("id int").parquet(
            self.path, recursiveFileLookup=True
        )
        # Join the URLs in the JVM; PySpark's `inputFiles()` would make one Py4J call per file.
        string_utils = getattr(self._spark._jvm, "org.apache.hadoop.util.StringUtils")
        urls = string_utils.join("\n", scan._jdf.inputFiles())
        return urls.split("\n") if urls else []

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def subfolders(self, pattern: str) -> list[str]:
        """Return the relative paths of the subdirectories that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or []
        paths = (
            status.getPath().toString() for status in statuses if status.isDirectory()
        )
        prefix = f"{self.qualified()}/"
        return [path.removeprefix(prefix) for path in paths]

    def move(self, name: str, new_name: str) -> None:
        """Rename a path without overwriting an existing destination."""
        if self.exists(new_name) or not self._files.rename(
            *map(self._locate, (name, new_name))
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def has_record(self, name: str) -> bool:
        return self.exists(f"{name}/{_RECORD_FILENAME}")

    def read_record(self, name: str) -> dict[str, Any]:
        with closing(
            self._files.open(self._locate(f"{name}/{_RECORD_FILENAME}"))
        ) as stream:
            return json.loads(stream.readAllBytes())

    def publish_record(self, name: str, record: Mapping[str, Any]) -> None:
        """Atomically publish a JSON record under a new name. Only one concurrent writer succeeds.

        A rename may silently overwrite a file, but never a non-empty directory: the source is moved
        inside it instead. So the record is staged in a directory and read back to detect a conflict.
        """
        writer_id = uuid4().hex
        staging_dir = f"{name}.{writer_id}.draft"
        with closing(
            self._files.create(self._locate(f"{staging_dir}/{_RECORD_FILENAME}"), False)
        ) as stream:
            stream.write(json.dumps({**record, "writer": writer_id}).encode())
        self.move(staging_dir, name)
        if self.read_record(name)["writer"] != writer_id:
            raise FileExistsError(f"{self.path}/{name}")
