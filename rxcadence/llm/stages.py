"""Run corpus pipeline stages in sequence, each reading the previous stage's Parquet output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table, create_small_df
from rxcadence.sources.workspace import scratch_scope, materialize_and_cleanup

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]

DOCUMENTS = "documents"
_MANIFEST = "manifest"


def run_stages(spark: SparkSession, stages: Stages, data_dir: str) -> DataFrame:
    """Run all stages and return the final output.

    Each intermediate table is cleaned up after the next stage, so at most two are stored at a time.
    """

    def run_through(step: int) -> DataFrame:
        if step == 1:
            docs = read_table(spark, data_dir, DOCUMENTS)
        else:
            docs = materialize_and_cleanup(spark, partial(run_through, step - 1))
        _, stage = stages[step - 1]
        return stage(spark, docs, data_dir)

    return materialize_and_cleanup(spark, partial(run_through, len(stages)))


def resume_stages(
    output: OutputFolder,
    stages: Stages,
    data_dir: str,
    inputs: Sequence[str] = (DOCUMENTS,),
) -> DataFrame:
    """Like `run_stages`, but checkpoint each stage by name and resume from the latest checkpoint.

    An interrupted run loses only the stage in progress, and only the latest checkpoint is needed
    to resume. Raises `ValueError` if the output folder was created with different stages or with
    different files in the `inputs` tables. Changes to a stage's code are not detected.
    """
    spark = output.spark
    names = [name for name, _ in stages]
    _ensure_manifest(
        output,
        names,
        [_files_checksum(read_table(spark, data_dir, name)) for name in inputs],
    )
    n_completed = max(
        (step for step, name in enumerate(names, 1) if output.has(name)), default=0
    )
    docs = (
        output.read_table(names[n_completed - 1])
        if n_completed
        else read_table(spark, data_dir, DOCUMENTS)
    )
    for name, stage in stages[n_completed:]:
        with scratch_scope(spark):
            docs = output.write_table(name, stage(spark, docs, data_dir))
    return docs


def stage_report(output: OutputFolder, stages: Stages, data_dir: str) -> DataFrame:
    """Report data volume per `source` for the input (`step` 0) and each checkpointed `stage`.

    Returns `n_rows`, `n_bytes` and `n_tokens`. The last two are null for tables without text or
    tokens, respectively.
    """
    completed = [
        (step, name) for step, (name, _) in enumerate(stages, 1) if output.has(name)
    ]
    sizes = [_source_sizes(0, DOCUMENTS, read_table(output.spark, data_dir, DOCUMENTS))]
    sizes += [
        _source_sizes(step, name, output.read_table(name)) for step, name in completed
    ]
    return reduce(DataFrame.unionByName, sizes)


def _ensure_manifest(
    output: OutputFolder, names: list[str], checksums: list[int]
) -> None:
    """Write a manifest of stage names and input checksums, or validate the existing one."""
    if not output.has(_MANIFEST):
        schema = "stages array<string>, input_checksums array<long>"
        output.write_table(
            _MANIFEST, create_small_df(output.spark, [(names, checksums)], schema)
        )
    elif output.read_table(_MANIFEST).first() != (names, checksums):
        raise ValueError(
            f"{output.root} was begun with other inputs or stages; use a new folder"
        )


def _files_checksum(df: DataFrame) -> int:
    """Hash a table's file names, sizes and modification times without reading any data columns."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    ]
    file_hashes = df.select(F.xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(F.zeroifnull(F.bit_xor("file"))).first()[0]


def _source_sizes(step: int, stage: str, df: DataFrame) -> DataFrame:
    n_bytes = F.octet_length("text") if "text" in df.columns else F.lit(None)
    n_tokens = (
        F.size("token_ids") if step and "token_ids" in df.columns else F.lit(None)
    )
    sizes = df.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.sum(n_bytes.cast("long")).alias("n_bytes"),
        F.sum(n_tokens.cast("long")).alias("n_tokens"),
    )
    return sizes.select(F.lit(step).alias("step"), F.lit(stage).alias("stage"), "*")
