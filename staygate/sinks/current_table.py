"""A current-state table keyed by an id: merging inserts new ids, replaces older versions with
newer ones and ignores versions older than what is stored.

The table is Parquet partitioned by a hash bucket of the key.  A merge appends keys it has never
seen as new files and rewrites only the buckets that hold keys it has seen, keeping the greatest
version per key over stored and incoming rows; a checkpoint cuts the lineage so the rewrite never
reads the files it replaces.  Because the greatest version wins, applying batches in any order, or
applying one twice, ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.operators.current import latest_versions
from staygate.session import dynamic_overwrite, ensure_checkpoint_dir

BUCKET = "_bucket"


class CurrentTable:
    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str], buckets: int = 256):
        self.spark, self.path, self.key, self.order, self.buckets = spark, path, key, order, buckets

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET)

    def merge(self, incoming: DataFrame) -> None:
        """Insert new keys and replace older versions of known keys.

        New keys are appended as new files in their buckets.  Only buckets holding keys with a stored
        version below the incoming one (corrections) are rewritten, with the greatest version per key.
        """
        ensure_checkpoint_dir(self.spark)
        rows = incoming.filter(F.col(self.key).isNotNull()).withColumn(
            BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)))
        latest = latest_versions(rows, self.key, self.order)
        if not self._exists():
            latest.repartition(BUCKET).write.partitionBy(BUCKET).parquet(self.path)
            return
        stored = self.spark.read.parquet(self.path)
        # Versions not above the stored one change nothing, so they are neither kept nor written again.
        version = F.struct(*self.order, *[c for c in latest.columns if c not in (self.key, BUCKET, *self.order)])
        known = stored.select(self.key, version.alias("_known"))
        # Cut lineage: both the rewrite and the append below must not read the files replaced.
        latest = (latest.join(known, self.key, "left").filter(F.col("_known").isNull() | (version > F.col("_known")))
                  .withColumn("_known", F.col("_known").isNotNull()).checkpoint())
        touched = latest.filter("_known").select(BUCKET).distinct()
        in_touched = latest.join(touched, BUCKET, "left_semi").drop("_known")
        elsewhere = latest.join(touched, BUCKET, "left_anti").drop("_known")
        rewritten = latest_versions(
            stored.join(touched, BUCKET, "left_semi").select(*in_touched.columns).unionByName(in_touched),
            self.key, self.order).checkpoint()
        with dynamic_overwrite(rewritten.sparkSession):
            rewritten.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.path)
        elsewhere.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(self.path)
