"""Scratch directories on storage shared by all executors.

Intermediate results are written under the directory set in ``spark.checkpoint.dir``, never only to executor disks or
memory, so a job can recover from the loss of any executor.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode only."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is kept until the application exits, since lazy DataFrames may still read from it."""
    scratch_dir = SharedPath(
        spark, f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir.uri


@contextmanager
def staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a staging directory and delete it when the context exits, even on error."""
    staging_dir = create_scratch_dir(spark, label)
    try:
        yield staging_dir
    finally:
        SharedPath(spark, staging_dir).remove()


def _write_and_reload(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Shuffle files are not reused, so they are cleaned up eagerly."""
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(f"{output_dir}/rows")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/rows")


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns and the optimizer has accurate
    size statistics.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str = "stage") -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the context exits."""
    with staging_folder(rows.sparkSession, label) as staging_dir:
        yield _write_and_reload(rows, staging_dir)


def run_materialized_stages(
    rows: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run labelled stages in order, materializing each output and deleting it once the next is written."""
    spark, previous_dir = rows.sparkSession, None
    for label, stage in stages:
        stage_dir = create_scratch_dir(spark, label)
        rows = _write_and_reload(stage(rows), stage_dir)
        if previous_dir:
            SharedPath(spark, previous_dir).remove()
        previous_dir = stage_dir
    return rows
