"""File and folder helpers built on the Hadoop FileSystem API."""

from collections.abc import Iterable
from contextlib import closing
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=16)
def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including its scheme, so it is the same on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Concatenate in the JVM so that thousands of paths can be fetched in a single Py4J call.
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return the size, file count and modification time of a file or folder as a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getLength()} {summary.getFileCount()} {mtime}"


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, source), (_, destination) = _resolve_path(spark, path), _resolve_path(
        spark, target
    )
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"{path} can't be renamed to {target}")


class ManagedFolder:
    """A folder created by the current run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._file_system, self._location = _resolve_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def move_to(self, target: str) -> None:
        move(self._spark, self.path, target)
        self.path = target
        _, self._location = _resolve_path(self._spark, target)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
