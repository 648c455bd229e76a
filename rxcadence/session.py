"""SparkSession setup for the library's jobs."""

from __future__ import annotations

import shutil
import threading
import uuid
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature build compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Boosting runs hundreds of short Python tasks, and TCP can add 40 ms of latency to each.
    "spark.python.unix.domain.socket.enabled": "true",
    # With the Spark UI disabled, rendering the full plan on each AQE update is wasted time.
    "spark.sql.ui.explainMode": "simple",
    # Recording a call site for each column expression slows down building wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_package: set[str] = set()
_ship_package_lock = threading.Lock()


def build_session(
    app_name: str = "rxcadence",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # A package imported from an archive was already distributed to executors via --py-files.
        if sc.applicationId in _applications_with_package or not package_dir.is_dir():
            return
        archive = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, f"{package_dir.name}-tasks"
        )
        sc.addPyFile(
            shutil.make_archive(
                str(archive), "zip", package_dir.parent, package_dir.name
            )
        )
        _applications_with_package.add(sc.applicationId)
