"""SparkSession setup and execution helpers shared by all jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# None of these settings affects results. The jobs run many short, similar stages, so the last three
# avoid recompiling the same generated code and capturing the call site of each column expression.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "cohortml") -> SparkSession:
    """Get or create a SparkSession; the master and resources are set through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that reduce the task count when listing and reading kilobyte-sized files."""
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": 64 << 10,
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortml-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory for one run of ``job_name``."""
    return f"{get_shared_dir(spark)}/cohortml/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that downstream reads benefit from column pruning.

    The data is written to a new directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    sc = df.sparkSession.sparkContext
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def balanced_task_count(df: DataFrame) -> int:
    """Round a stored table's partition count up to a multiple of the cores, so none sits idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(df.rdd.getNumPartitions() / num_cores))


def spread(df: DataFrame) -> DataFrame:
    """Ensure a partition per core before costly per-row work, shuffling only if there are fewer."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, map(list, columns)))), struct_type
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow, for task functions that build record batches from rows."""
    return to_arrow_schema(StructType.fromDDL(schema))


def compute_once(func: Callable) -> Callable:
    """Return a thread-safe wrapper that evaluates ``func`` on first use and caches the result."""
    cached_func, lock = cache(func), Lock()

    def wrapper():
        with lock:
            return cached_func()

    return wrapper


def submit_in_background(spark: SparkSession, action: Callable) -> Future:
    """Start a Spark action on its own thread, in the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
