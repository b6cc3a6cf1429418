"""Every version of each record with the time it was valid, as a stored table.

A record's rows arrive with the time they landed.  Rows in a row with equal content are one version, valid from
the first of them until the next version begins.  A file that comes late can put a version between two
others, or split one: A, A with a B landing between them is A, B, A.  So each version also keeps the times at
which it was seen.

Merging a file reads the stored versions of the records in it, works out their new versions and writes
those as a part of their own, in which a record replaces what earlier parts say about it.  The result does not
depend on the order of files, and merging one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staygate.sources.files import names


class VersionHistory:
    def __init__(self, spark: SparkSession, folder: str, key: str, time: str, content: list[str]):
        """``content`` names the columns that make a version.  Of rows of a record that landed at the same time,
        the one with the greatest content counts, compared column by column."""
        self.spark, self.folder, self.key, self.time, self.content = spark, folder, key, time, content

    def read(self) -> DataFrame:
        """(<key>, version, valid_from, valid_to, the content's columns), ``valid_to`` null for the last version."""
        return self._stored().select(self.key, "version", "valid_from", "valid_to", "content.*")

    def as_of(self, time) -> DataFrame:
        """The records as they were known at a time."""
        return self.read().filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))

    def merge(self, rows: DataFrame) -> None:
        """Add the rows of landed files, given in any order or once more; rows without a key or time are left out."""
        landed = (rows.filter(F.col(self.key).isNotNull() & F.col(self.time).isNotNull())
                  .select(self.key, F.col(self.time).alias("seen"), F.struct(*self.content).alias("content")))
        parts = self._parts()
        if parts:
            known = self._stored().join(landed.select(self.key), self.key, "left_semi")
            landed = landed.unionByName(known.select(self.key, F.explode("seen").alias("seen"), "content"))
        number = int(parts[-1].split("=")[1]) + 1 if parts else 1
        self._versions(landed).write.parquet(f"{self.folder}/part={number}")

    def _versions(self, landed: DataFrame) -> DataFrame:
        by_time = Window.partitionBy(self.key).orderBy("seen")
        seen = landed.groupBy(self.key, "seen").agg(F.max("content").alias("content"))
        before = F.lag("content").over(by_time)
        number = F.sum(F.when(before.eqNullSafe(F.col("content")), 0).otherwise(1)).over(by_time).cast("int")
        versions = (seen.withColumn("version", number).groupBy(self.key, "version")
                    .agg(F.min("seen").alias("valid_from"), F.first("content").alias("content"), F.sort_array(F.collect_list("seen")).alias("seen")))
        return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(self.key).orderBy("version")))

    def _parts(self) -> list[str]:
        """Parts whose write has ended, oldest first."""
        found = [n for n in names(self.spark, self.folder) if "_SUCCESS" in names(self.spark, f"{self.folder}/{n}")]
        return sorted(found, key=lambda n: int(n.split("=")[1]))

    def _stored(self) -> DataFrame:
        """All versions; of each record those of the latest part that has it."""
        parts = self._parts()
        rows = self.spark.read.option("basePath", self.folder).parquet(*[f"{self.folder}/{p}" for p in parts])
        if len(parts) > 1:
            latest = F.max("part").over(Window.partitionBy(self.key))
            rows = rows.withColumn("_latest", latest).filter(F.col("part") == F.col("_latest"))
        return rows.drop("part", "_latest")
