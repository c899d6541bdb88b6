"""Compaction of bar stores: which bucket versions can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlens.sources.tables import read_table
from barlens.storage import input_tag, write_and_read

#: Parts that each store's versions are dealt into where they meet its running refreshes; one store may be far
#: busier than the rest.
PARTS = 16


def removable_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Superseded versions that no running refresh reads: ``version_id, store, bucket, superseded_by, bytes``.

    A bucket's versions follow each other by ``committed_at``, then ``version_id``. A refresh without an end
    reads, in every bucket of its store, the last version committed when it started. Versions are ordered within
    a day, and days within a bucket, so that a busy bucket isn't sorted in one task.
    """
    bucket_day = ["store", "bucket", "day"]
    at = F.struct("committed_at", "version_id")
    dated = versions.withColumn("day", F.to_date("committed_at"))
    days = dated.groupBy(*bucket_day).agg(F.min(at).alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("store", "bucket").orderBy("day"))
    same_day = F.lead(at).over(Window.partitionBy(*bucket_day).orderBy("committed_at", "version_id"))
    followed = dated.withColumn("same_day", same_day).join(days.select(*bucket_day, next_day.alias("next_day")), bucket_day)
    superseded = followed.withColumn("next", F.coalesce("same_day", "next_day")).where("next IS NOT NULL")

    running = runs.where("ended_at IS NULL").select(F.col("store").alias("read_store"), "started_at").distinct()
    running = running.withColumn("read_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    reads = (
        (F.col("store") == F.col("read_store"))
        & (F.pmod(F.xxhash64("version_id"), F.lit(PARTS)) == F.col("read_part"))
        & (F.col("committed_at") <= F.col("started_at"))
        & (F.col("started_at") < F.col("next.committed_at"))
    )
    free = superseded.join(running, reads, "left_anti")
    return free.select("version_id", "store", "bucket", F.col("next.version_id").alias("superseded_by"), "bytes")


def feed_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions to remove, and write the store log as it is without them."""
    versions, name = read_table(spark, data_dir, "store_versions"), ("store", input_tag(data_dir))
    removed = write_and_read(removable_versions(versions, read_table(spark, data_dir, "refresh_runs")), *name, "removed_versions")
    write_and_read(versions.join(removed, "version_id", "left_anti"), *name, "store_versions")
    return removed
