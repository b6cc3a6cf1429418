"""Compressed, replayable archive of landed files' raw lines.

The archive is a Parquet table (zstd) partitioned by file name.  Writing uses dynamic partition
overwrite, so archiving a file again replaces exactly that file's partition and never duplicates
its lines; other files stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staygate.session import dynamic_overwrite

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("file_name", T.StringType())])


def archive_lines(lines: DataFrame, archive_dir: str, compression: str = "zstd") -> None:
    """Write (file_name, line_no, line) rows into the archive, replacing re-archived files."""
    rows = lines.select(F.col("line_no").cast("long"), "line", "file_name")
    with dynamic_overwrite(lines.sparkSession):
        (rows.hint("rebalance", "file_name").write.mode("overwrite")
         .option("compression", compression).partitionBy("file_name").parquet(archive_dir))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    # Partition values are kept as strings: a file name must never be read as a number or date.
    return (spark.read.schema(ARCHIVE_SCHEMA)
            .option("basePath", archive_dir).parquet(archive_dir)
            .select("file_name", "line_no", "line"))


def restore_file(archive: DataFrame, file_name: str, out_dir: str) -> None:
    """Write one archived file back as text, its lines in line_no order (a distributed sort)."""
    (archive.filter(F.col("file_name") == file_name).orderBy("line_no").select("line")
     .write.mode("errorifexists").option("lineSep", "\n").text(out_dir))
