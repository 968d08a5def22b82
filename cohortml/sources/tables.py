"""Read the Parquet input tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from cohortml.schema import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, extra_measures: Sequence[str] = ()
) -> DataFrame:
    """Read ``data_dir/name.parquet`` (file or folder), including ``extra_measures`` as doubles.

    Raises a ``ValueError`` naming the column if one is missing or has the wrong type.
    """
    schema = ", ".join(
        [TABLE_SCHEMAS[name], *[f"`{measure}` double" for measure in extra_measures]]
    )
    df = spark.read.parquet(_path(data_dir, name))
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    expected_schema = StructType.fromDDL(schema)
    for field in expected_schema:
        actual = actual_types.get(field.name.lower())
        expected = field.dataType.simpleString()
        if actual is None:
            raise ValueError(f"Column {name}.{field.name} is absent")
        if actual != expected:
            raise ValueError(f"Column {name}.{field.name} is {actual}, not {expected}")
    return df.select(expected_schema.names)


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the table's files."""
    files_df = spark.read.format("binaryFile").load(_path(data_dir, name))
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} ({} bytes, checksum {})".format(
        name, *files_df.agg(F.sum("length"), checksum).first()
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
