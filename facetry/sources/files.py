"""Utilities for marker files, manifests and listings on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1024 * 1024


def join(base: str, path: str) -> str:
    """Resolve ``path`` against ``base``, leaving absolute paths and URIs unchanged."""
    return path if urlparse(path).scheme else posixpath.join(base, path)


def unique_suffix() -> str:
    """Return a random suffix that prevents output name collisions between attempts."""
    return uuid.uuid4().hex[:12]


def _locate(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List sorted names with ``prefix`` directly in ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List part file names in partition order, assuming each task wrote one file."""
    names = list_names(spark, folder, prefix="part-")
    return sorted(names, key=lambda name: int(name.split("-")[1]))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file atomically by renaming a temporary file."""
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f"_{name}.{unique_suffix()}")
    fs, hadoop_path = _locate(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


class ManagedFolder:
    """A uniquely named folder that this object creates and can therefore safely delete.

    Nothing else in the library deletes from shared storage.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{unique_suffix()}"
        self.path = posixpath.join(parent, self.name)
        make_folder(spark, self.path)

    def concatenate(self, subfolder: str, names: Sequence[str], target: str) -> None:
        """Concatenate files from a subfolder in the given order, creating ``target`` atomically.

        The source files may be removed. File systems with native concat, such as HDFS, only relink
        their blocks. On other file systems the bytes are streamed through a small buffer.
        """
        folder = f"{self.path}/{subfolder}"
        if len(names) == 1:
            rename(self._spark, f"{folder}/{names[0]}", target)
            return
        sc = self._spark.sparkContext
        temp_path = f"{folder}/_joined-{unique_suffix()}"
        fs, hadoop_path = _locate(self._spark, temp_path)
        parts = [_locate(self._spark, f"{folder}/{name}")[1] for name in names]
        # HDFS concat rejects empty or encrypted files.
        parts = [part for part in parts if fs.getFileStatus(part).getLen()]
        supports_concat = fs.hasPathCapability(
            hadoop_path, "fs.capability.paths.concat"
        )
        if parts and supports_concat and not fs.getFileStatus(parts[0]).isEncrypted():
            path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
            sources = sc._gateway.new_array(path_class, len(parts))
            for index, part in enumerate(parts):
                sources[index] = part
            fs.create(hadoop_path, False).close()
            fs.concat(hadoop_path, sources)
        else:
            copy_bytes = getattr(sc._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
            with closing(fs.create(hadoop_path, False)) as output_stream:
                for part in parts:
                    with closing(fs.open(part)) as input_stream:
                        copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES)
        rename(self._spark, temp_path, target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)
