"""Distribute the library to a session's executors so that Python workers can import it."""

from __future__ import annotations

import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to all current and future executors, once per SparkContext.

    No-op if the library was loaded from an archive, since `--py-files` has already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            uuid.uuid4().hex,
            f"{_PACKAGE_DIR.name}-code.zip",
        )
        zip_path.parent.mkdir()
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                arcname = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(arcname, module.read_bytes())
        sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)
