"""Make the package importable on Python workers, regardless of how the application was launched."""

import io
import os
import uuid
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from kitchenscope.sources.files import resolve_hadoop_path, write_bytes
from kitchenscope.sources.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_targets: WeakSet = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per SparkContext.

    Skipped if it was loaded from a `--py-files` archive or is on a local session's Python path.
    """
    sc = spark.sparkContext
    search_paths = [".", *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
    is_on_path = _PACKAGE_DIR.parent in (
        Path(folder).resolve() for folder in search_paths
    )
    if not _PACKAGE_DIR.is_dir() or is_on_path and sc.master.startswith("local"):
        return
    with _shipping_lock:
        if sc not in _shipped_targets:
            path = f"{shared_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
            write_bytes(spark, path, _build_package_archive())
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.deleteOnExit(hadoop_path)
            sc.addPyFile(fs.makeQualified(hadoop_path).toString())
            _shipped_targets.add(sc)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
