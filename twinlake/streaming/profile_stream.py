"""A table profile kept current while rows arrive as a stream.

Each micro-batch is counted on its own: its exact value counts per column (missing values
included) are written into a partition named by the batch id. The checkpoint says which
batch comes next, and a batch that is replayed after a stop replaces its partition, so every
row counts once. The counts of all batches add up to those of all rows, and the profile is
computed from them with the same code as the batch profile, whatever the batch boundaries
and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.kinds import profiled_columns
from twinlake.operators.profile import PROFILE_SCHEMA, profile_from_counts, value_counts


def counts_so_far(spark: SparkSession, path: str) -> DataFrame:
    """The value counts of all batches added up."""
    # The text follows from the key; grouping by it as well lets Spark hash instead of sort.
    return spark.read.parquet(path).groupBy("column_name", "key", "text").agg(
        F.min("num").alias("num"), F.min("t").alias("t"), F.min("b").alias("b"), F.sum("cnt").alias("cnt"))


def run(spark: SparkSession, source: str, glob: str | None, schema, table_name: str,
        out: str, checkpoint: str, files_per_batch: int = 256) -> DataFrame:
    """Profile ``source`` as a stream until no input is left; returns the published
    profile. Rerunning with the same ``checkpoint`` resumes where it stopped."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = reader.parquet(source)
    cols = profiled_columns(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (value_counts(batch, cols, keep_missing=True).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/batch_counts"))
        profile = profile_from_counts(counts_so_far(spark, f"{out}/batch_counts"), cols, table_name, spark)
        profile.write.mode("overwrite").parquet(f"{out}/profile/batch_id={batch_id}")

    query = (rows.writeStream
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(publish).start())
    query.awaitTermination()
    return current_profile(spark, out)


def current_profile(spark: SparkSession, out: str) -> DataFrame:
    """The profile published after the latest batch."""
    published = spark.read.schema(PROFILE_SCHEMA.add("batch_id", "long")).parquet(f"{out}/profile")
    last = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == last).drop("batch_id")
