"""Path utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark does not wrap them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def require_only_output(spark: SparkSession, output_dir: str, prefix: str) -> None:
    """Raise if overwriting ``output_dir`` would delete anything but prior ``prefix*`` output."""
    for name in children(spark, output_dir):
        if not name.lstrip(".").startswith((prefix, "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{output_dir} holds {name}, which this job didn't write"
            )
