"""Versioned outputs: each write creates a new version alongside the previous ones.

A version becomes visible only once it is committed. Readers therefore never see partial output, a
failed run leaves the previous version current, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from rxcadence.sources.workspace import glob_paths, touch

_VERSION_GLOB = "v" + "[0-9]" * 6
_SUCCESS_MARKER = "/_SUCCESS"


def write_version(
    spark: SparkSession, base_dir: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next version under `base_dir` using `write_fn`, commit it and return its path."""
    existing_versions = [
        int(path[-6:]) for path in glob_paths(spark, f"{base_dir}/{_VERSION_GLOB}")
    ]
    path = f"{base_dir}/v{max(existing_versions, default=0) + 1:06}"
    write_fn(path)
    touch(spark, path + _SUCCESS_MARKER)
    return path


def get_current_versions(spark: SparkSession, dir_glob: str) -> dict[str, str]:
    """Map the name of each matching directory to the path of its latest committed version."""
    markers = sorted(glob_paths(spark, f"{dir_glob}/{_VERSION_GLOB}{_SUCCESS_MARKER}"))
    return {
        marker.split("/")[-3]: marker.removesuffix(_SUCCESS_MARKER)
        for marker in markers
    }


def get_current_version(spark: SparkSession, base_dir: str) -> str | None:
    return next(iter(get_current_versions(spark, base_dir).values()), None)
