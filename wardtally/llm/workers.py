"""Setup for the Python workers on Spark executors."""

from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_UPLOAD_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the workers and limit Arrow batches to 2 MB.

    Text processing uses many times the input size in memory, so Spark's default batches are too
    large. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 * 2**20))
    # Spark manages this directory and serves added files to all executors, including replacements.
    zip_path = Path(
        SparkFiles.getRootDirectory(), "shipped", f"{_PACKAGE_DIR.name}-code.zip"
    )
    with _UPLOAD_LOCK:
        # If the package is running from an archive, it was already submitted with the application.
        if _PACKAGE_DIR.is_dir() and not zip_path.exists():
            zip_path.parent.mkdir(exist_ok=True)
            with ZipFile(zip_path, "w") as zip_file:
                for source in _PACKAGE_DIR.rglob("*.py"):
                    zip_file.writestr(
                        str(source.relative_to(_PACKAGE_DIR.parent)),
                        source.read_bytes(),
                    )
            spark.sparkContext.addPyFile(str(zip_path))
