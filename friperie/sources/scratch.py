"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from friperie.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="friperie-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.create_session_folder(spark, get_scratch_root(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, truncating its lineage and preserving its partitions."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics. A
    materialized lookup table below the session's broadcast threshold is therefore broadcast,
    avoiding a shuffle of the other side of the join. A larger one uses a regular shuffle join.
    """
    return write_and_read(df, f"{create_scratch_folder(df.sparkSession, prefix)}/rows")


@contextmanager
def staged(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so that micro-batch files do not accumulate."""
    spark = df.sparkSession
    with files.temporary_folder(spark, get_scratch_root(spark), prefix) as folder:
        yield write_and_read(df, f"{folder}/rows")


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.glob_escape(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small writes overlap with large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
