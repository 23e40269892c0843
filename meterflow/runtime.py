"""Session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BLOCK_ROWS_SETTING = "spark.meterflow.blockRows"
DEFAULT_BLOCK_ROWS = 8192

# Compressed readings expand about 60x when converted to sorted rows that include their history.
_WIDE_TASK_INPUT_BYTES = 4 << 20

# Bytes of compressed readings per scan task, sized so that their hourly sums fit in task memory.
_SCAN_TASK_BYTES = 32 << 20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library needs no special configuration, so any existing session also works."""
    builder = SparkSession.builder.appName("meterflow").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_default_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_block_rows(df: DataFrame) -> int:
    """Return the block size: the number of consecutive steps of one series that may be assigned to the same task."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def repartition_for_compute(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Hash-partition before work that is compute-intensive relative to its input size.

    The partition count is explicit because adaptive query execution (AQE) coalesces partitions by size
    and would run such work on too few cores.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def _wide_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaf_sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    required_partitions = (
        sum(size for size in leaf_sizes if size < default_size)
        // _WIDE_TASK_INPUT_BYTES
    )
    target_partitions = max(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(
        target_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def repartition_for_wide_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`repartition_for_compute`, for sorting wide rows. Larger inputs get more partitions, not larger ones."""
    return df.repartition(_wide_partitions(df), *columns)


@contextmanager
def bounded_task_size(df: DataFrame) -> Iterator[None]:
    """Bound the size of scan, join and aggregation tasks while ``df`` is computed by scaling their count with the input.

    With a fixed number of shuffle partitions, spill would grow with the input. AQE coalesces the small partitions.
    """
    spark = df.sparkSession
    n_partitions = _wide_partitions(df)
    with ExitStack() as stack:
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            stack.enter_context(
                temporary_default_setting(
                    spark, _INITIAL_PARTITIONS_SETTING, str(n_partitions)
                )
            )
            stack.enter_context(
                temporary_default_setting(
                    spark, "spark.sql.files.maxPartitionBytes", str(_SCAN_TASK_BYTES)
                )
            )
        yield


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files, which Spark partitions by file count rather than by data size."""
    return df.coalesce(_wide_partitions(df))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under the cluster's shared ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/meterflow-{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    until: ExitStack | None = None,
    **options: str,
) -> DataFrame:
    """Write ``df`` to a new Parquet table in shared scratch space and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The table is
    deleted when the application exits, or as soon as ``until`` closes.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    hadoop_path = getattr(df.sparkSession._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    file_system.deleteOnExit(hadoop_path)
    if until is not None:
        until.callback(file_system.delete, hadoop_path, True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, purpose: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`materialize`, but bucketed and sorted, so that grouping or joining on ``keys`` avoids a shuffle."""
    spark = df.sparkSession
    table_name = f"meterflow_{uuid.uuid4().hex}"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        new_scratch_path(spark, purpose)
    )
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    writer = (
        repartition_for_wide_sort(df, *keys)
        .write.bucketBy(_wide_partitions(df), *keys)
        .sortBy(*order)
    )
    with bounded_task_size(df):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=file_system.makeQualified(hadoop_path).toString(),
            compression="zstd",
        )
    file_system.deleteOnExit(hadoop_path)
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog entry, which can be dropped once the DataFrame has been resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to shared scratch space, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use this instead of :func:`materialize` when partitioning and row order must be preserved."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Run an action that submits Spark jobs for each item, on up to ``width`` threads; return results in input order."""
    with ThreadPoolExecutor(max_workers=width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
