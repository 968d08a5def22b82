"""Materialize intermediate tables in shared storage, so they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cohortml.runtime import new_run_dir, session_settings

# A single row can be several megabytes, so the writer checks its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, mode=mode)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new persistent table in shared storage."""
    return write_table(df, new_run_dir(df.sparkSession, name))


class Scratch:
    """Context manager for a directory of temporary tables, which is deleted on exit."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._context = spark.sparkContext
        self._folder = new_run_dir(spark, job_name)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def write(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_path())

    def join_summary(
        self, df: DataFrame, summary: DataFrame, join_key: str
    ) -> DataFrame:
        """Join ``df`` with an aggregate on ``join_key``, letting skewed keys split across tasks.

        The aggregate is materialized first, because adaptive query execution (AQE) does not split
        a skewed join that reads directly from an aggregate.
        """
        return df.join(self.write(summary).hint("shuffle_hash"), join_key)
