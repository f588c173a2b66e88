"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# By default, a file stream ignores late files that are over a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not len(paths):
        return []
    # Fetch the listing as one string, "{path,path}", to avoid JVM round trips for each entry.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(name[:-1] for name in listing.split(f"{paths[0].getParent()}/")[1:])


def glob_as_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to the regular expression Spark uses to match file names."""
    return (
        _get_jvm_class(spark, "org.apache.hadoop.fs.GlobPattern")(pattern)
        .compiled()
        .pattern()
    )


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a UTF-8 file. Fails without overwriting if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
