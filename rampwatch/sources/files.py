"""Helpers for directory listing and small control file I/O through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(folder: str, name: str) -> str:
    """Join ``folder`` and ``name`` into a path."""
    return f"{str(folder).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and resolved against the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_bytes(spark, path).decode("utf-8-sig")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file. Return an empty string if it is missing or an interrupted write left it empty."""
    return read_text(spark, path) if exists(spark, path) else ""


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, content.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named temporary directory that the caller has just created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def remove_temp_dir_at_exit(spark: SparkSession, folder: str) -> None:
    """Like :func:`remove_temp_dir`, but deferred to application exit because lazy results still read the files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
