"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would resolve it to."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or [] if the directory does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    hadoop = spark._jvm.org.apache.hadoop
    statuses = fs.listStatus(path, hadoop.fs.GlobFilter(f"{prefix}*"))
    # Fetch all paths as one string; a JVM call per path would be slow for long-lived tables.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(
        entry.rpartition("/")[2] for entry in paths.mkString("\0").split("\0") if entry
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, path = _resolve_path(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if it already exists."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_tree(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only the scratch module calls this, on paths it owns."""
    fs, path = _resolve_path(spark, folder)
    fs.delete(path, True)
