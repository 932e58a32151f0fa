"""Intermediate tables of one job, kept in the cluster's shared folder.

A job that reads an expensive result several times writes it once as Parquet
under the folder `spark.checkpoint.dir` names, where it outlives lost
executors, and drops it when no later step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemoflow.session import work_folder


# Rows go to Python workers in batches of at most this size. Spark's default of 10,000 rows a batch would
# hold hundreds of megabytes where texts are long, in the worker and in the executor.
BATCH_BYTES = "4m"
# Whether a query's shuffle files go as soon as it ends, and not only when the driver collects its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder for the tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        self.root = work_folder(spark, job)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and return a scan of what was written. The shuffle files of the write are removed: nothing reads
        them again, and over the steps of a job they would add up to many times its input."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(CLEAN_SHUFFLES, "false")
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(path, compression="zstd")  # texts take far less room than with the default
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables this run wrote; no frame read later may depend on them."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.root}/{name}"
            self._made.remove(path)
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and return a scan of it, which ends the lineage.

    A checkpoint would do that too, but keeps the estimated size of its plan. Over many rounds of joins
    the estimates multiply beyond all bounds, while a written table has its true size."""
    return Scratch(df.sparkSession, "step").keep(df, "rows")
