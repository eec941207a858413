"""Checkpointing and parallelism helpers. Intermediate results go to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None)
            or _create_temporary_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _create_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="strainlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return the checkpointed DataFrame."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back, so it can be re-split and has accurate size statistics.

    Long loops need this instead of ``checkpointed``, which keeps the plan's size estimate that every join multiplies.
    """
    location = new_scratch_folder(df.sparkSession, "stage")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def checkpoint_with_aggregates(
    df: DataFrame,
    *aggregates: str,
    save: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, list[Any]]:
    """Materialise ``df`` with ``save`` and evaluate aggregate expressions over it in the same pass."""
    observation = Observation()
    named_exprs = {f"figure_{index}": expr for index, expr in enumerate(aggregates)}
    saved_df = save(
        df.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in named_exprs.items()),
        )
    )
    metrics = observation.get
    return saved_df, [metrics[name] for name in named_exprs]


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition by ``keys`` into at least ``tasks`` partitions and at least one per core.

    Intended for small rows that are expensive to process. Adaptive query execution would coalesce such partitions
    based on their size in bytes, but it respects an explicit partition count.
    """
    return df.repartition(max(get_partition_count(df.sparkSession), tasks), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks in one do not leave the cluster idle."""
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
