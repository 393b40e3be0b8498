"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (checkpoints, stores, streams) write
    below it, so it has to be a shared file system visible to every executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        # Unset: fall back to a folder below the warehouse, which a cluster keeps on
        # shared storage as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_twinlake_checkpoints")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a DataFrame reading it.

    Used where one intermediate feeds several branches that must see exactly the
    same rows (for example partition-dependent numbering), and to cut long lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and return a DataFrame
    reading it.

    For large intermediates that several branches read: columns are compressed, each
    branch reads only those it needs, and Spark knows the size when it plans joins. Rows
    may come back in another order and in other partitions, which :func:`materialize` keeps.
    """
    path = f"{shared_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
