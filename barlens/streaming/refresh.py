"""Structured Streaming over arriving vendor files: live quotes and refreshed reports.

Vendor response files land in a folder and are read with a file stream of
fixed schema. ``availableNow`` processes whatever has arrived, in as many
micro-batches as the source chooses, and stops; running it again later picks
up only new files. Progress and state live in the checkpoint, so a stop and
restart neither loses nor double-counts a file.

* :func:`latest_quote_stream` keeps one state row per symbol in Spark's
  state store: the newest bar date and, within it, the newest version. Max is
  idempotent, so replayed files and duplicate deliveries change nothing.
* :func:`merge_stream` keeps a merged bar store current: the stored history in
  parts (:mod:`barlens.parts`), of which a batch rewrites only those that it has
  bars for, each with the newest version of every (symbol, date). It also lists
  the symbols that a batch touched.
* :func:`refresh_stream` reads that list as a stream in turn and recomputes the
  output only for the touched symbols, over their full merged history, so a
  corrected old bar changes every later week. Several outputs can share one store.
  Each batch writes under its own ``batch_id`` (overwritten on replay), and the
  final table takes, per symbol, the row of the latest batch that touched it.

One run at a time may refresh a store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from barlens.operators import indicators as ind
from barlens.operators import merge, scoring
from barlens.operators.resample import weekly_bars
from barlens.plans.levels import overview_of
from barlens.plans.technical import SCORE_INPUTS
from barlens.params import FEED_PARAMS, AnalysisParams
from barlens.sources.bars import scan_daily_bars
from barlens.sources.feed import valid_feed_bars
from barlens.sources.schemas import BAR_FEED, DAILY_BARS
from barlens.sources.tables import read_table
from barlens.parts import BUCKET_BYTES, KEYS, PartTable, bucket_of, with_part
from barlens.storage import exists, file_system, input_tag, modified_at, work_path, write_and_read

# Versioned store rows: daily bar columns plus the feed version that supplied them.
STORE_SCHEMA = StructType(
    [f for f in DAILY_BARS.fields]
    + [StructField("fetched_at", TimestampType(), True), StructField("fetch_id", LongType(), True)]
)

#: Tasks that resolve the versions of arriving bars, for each bucket of the store.
TASKS_PER_BUCKET = 8


def feed_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Vendor files under ``source`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(BAR_FEED).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


QUOTE_FIELDS = ("date", "close", "fetch_id", "fetched_at")


def latest_quote_stream(spark: SparkSession, feed: DataFrame, name: str) -> DataFrame:
    """Run the live-quote aggregation over ``feed`` and return the current quotes.

    One row per symbol: the valid bar with the greatest date, taking its
    newest version (latest ``fetched_at``, then largest ``fetch_id``). State
    and outputs live in the work folder ``streams/<name>``.
    """
    root = work_path(spark, "streams", name)
    out, checkpoint = f"{root}/results", f"{root}/checkpoint"
    valid = valid_feed_bars(feed)
    rank = F.struct("date", "fetched_at", "fetch_id")
    quotes = valid.groupBy("symbol").agg(F.max_by(F.struct(*QUOTE_FIELDS), rank).alias("q"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("symbol", "q.*").write.mode("overwrite").parquet(_batch_path(out, batch_id))

    _run(quotes.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return read_quotes(spark, out)


QUOTE_SCHEMA = StructType(
    [StructField("symbol", StringType()), StructField("date", DateType()), StructField("close", DoubleType()),
     StructField("fetch_id", LongType()), StructField("fetched_at", TimestampType())]
)


def read_quotes(spark: SparkSession, out: str) -> DataFrame:
    """Current quotes from the batch outputs (each symbol's newest version wins)."""
    if not exists(spark, out):
        return spark.createDataFrame([], QUOTE_SCHEMA)
    rows = spark.read.parquet(out)
    rank = F.struct("date", "fetched_at", "fetch_id")
    best = rows.groupBy("symbol").agg(F.max_by(F.struct(*QUOTE_FIELDS), rank).alias("q"))
    return best.select("symbol", *[F.col(f"q.{c}").alias(c) for c in QUOTE_FIELDS])


def merge_stream(spark: SparkSession, feed: DataFrame, stored: DataFrame, name: str, base: str, buckets: int) -> PartTable:
    """Merge arriving feed files into the store ``streams/<name>`` and return it.

    The stored history is copied into parts once, as ``streams/<base>``, which several stores can start from. Batch
    ``n`` writes version ``n`` of the store from the newest version below it. So a replayed batch does the same again.
    """
    root = work_path(spark, "streams", name)
    history = PartTable(spark, work_path(spark, "streams", base), STORE_SCHEMA)
    if history.last_version() is None:
        history.write(with_part(merge.store_rows(stored), buckets), version=0)
    store = PartTable(spark, root, STORE_SCHEMA, history)
    if not exists(spark, f"{root}/touched"):
        spark.createDataFrame([], "symbol string").write.parquet(f"{root}/touched")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.drop_superseded(before=batch_id)
        newest = merge.merge_versions(spark.createDataFrame([], STORE_SCHEMA), valid_feed_bars(batch), tasks=TASKS_PER_BUCKET * buckets)
        arrived = write_and_read(with_part(newest, buckets), "streams", name, "arrived")
        # At most one small row for each part reaches the driver.
        touched = {tuple(r) for r in arrived.select(*KEYS).distinct().collect()}
        if not touched:
            return
        current = store.read({key: folder for key, folder in store.parts(before=batch_id).items() if key in touched})
        store.write(merge.merge_versions(with_part(current, buckets), arrived, KEYS, len(touched)), batch_id, touched)
        # A replay lists its symbols once more, which only computes them again.
        arrived.select("symbol").distinct().coalesce(1).write.mode("append").parquet(f"{root}/touched")

    _run(feed.writeStream.foreachBatch(process), f"{root}/checkpoint")
    store.drop_superseded()
    return store


def refresh_stream(
    spark: SparkSession,
    feed: DataFrame,
    stored: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    name: str,
    store: str | None = None,
    base: str | None = None,
    buckets: int = 1,
) -> DataFrame:
    """Keep ``compute(merged bars of touched symbols)`` current as feed files arrive.

    ``stored`` is the stored daily history; ``compute`` maps merged daily bars
    (schema of ``daily_bars``) of some symbols to one row per symbol. State and
    outputs live in the work folder ``streams/<name>``, the merged bars in
    ``store`` and the stored ones in ``base``, by default below it. Returns the
    current result table after all available files.
    """
    root = work_path(spark, "streams", name)
    merged = merge_stream(spark, feed, stored, store or f"{name}/store", base or f"{name}/base", buckets)
    out_path = f"{root}/results"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = batch.distinct()
        in_buckets = {r[0] for r in touched.select(bucket_of("symbol", buckets)).distinct().collect()}
        if not in_buckets:
            return
        bars = merged.read({key: folder for key, folder in merged.parts().items() if key[0] in in_buckets})
        # A touched symbol without a result gets a row as well, which supersedes its earlier one.
        found = compute(bars.join(touched, "symbol", "left_semi").select(*merge.STORE_COLUMNS)).withColumn("present", F.lit(True))
        result = touched.join(found, "symbol", "left").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        result.write.mode("overwrite").parquet(_batch_path(out_path, batch_id))

    touched = spark.readStream.schema("symbol string").parquet(f"{merged.root}/touched")
    _run(touched.writeStream.foreachBatch(process), f"{root}/checkpoint")
    if not exists(spark, out_path):
        # No batch has had a valid row yet: an empty result with the computed columns.
        empty = spark.createDataFrame([], STORE_SCHEMA).select(*merge.STORE_COLUMNS)
        return spark.createDataFrame([], compute(empty).schema)
    return read_latest_results(spark, out_path)


def read_latest_results(spark: SparkSession, out_path: str) -> DataFrame:
    """Per symbol, the row written by the latest batch that touched it, unless that batch found no result."""
    rows = spark.read.parquet(out_path)
    fields = [c for c in rows.columns if c not in ("symbol", "batch_id")]
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct(*fields), "batch_id").alias("r"))
    return latest.where("r.present").select("symbol", "r.*").drop("present")


def _state_of(spark: SparkSession, path: str) -> str:
    """Names the present content of a file, or of a folder's files."""
    hadoop_path, fs = file_system(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at(spark, path)}"


def _feed_name(spark: SparkSession, data_dir: str) -> str:
    """Names the feed for a stream's state. A folder takes in further files; a single file is a feed of its own, so
    that a stream starts afresh when another delivery replaces it."""
    path = f"{data_dir.rstrip('/')}/bar_feed.parquet"
    hadoop_path, fs = file_system(spark, path)
    return "feed" if fs.getFileStatus(hadoop_path).isDirectory() else f"feed-{_state_of(spark, path)}"


def _feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table of ``data_dir`` as a stream: its folder of files, or the single file."""
    path = f"{data_dir.rstrip('/')}/bar_feed.parquet"
    hadoop_path, fs = file_system(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return feed_stream(spark, path)
    return feed_stream(spark, data_dir, file_glob="bar_feed.parquet")


def streaming_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live last quote of every code, from the feed file read as a stream."""
    return latest_quote_stream(spark, _feed_of(spark, data_dir), f"{input_tag(data_dir)}/latest_quote/{_feed_name(spark, data_dir)}")


def report_refresher(params: AnalysisParams) -> Callable[[DataFrame], DataFrame]:
    """``compute`` for :func:`refresh_stream`: the weekly report of each symbol."""
    def compute(merged: DataFrame) -> DataFrame:
        bars = scan_daily_bars(merged, params)
        return scoring.analyze(ind.latest_indicator_rows(weekly_bars(bars), params, SCORE_INPUTS))

    return compute


def overview_refresher(info: DataFrame, params: AnalysisParams) -> Callable[[DataFrame], DataFrame]:
    """``compute`` for :func:`refresh_stream`: the dashboard row of each symbol."""
    def compute(merged: DataFrame) -> DataFrame:
        return overview_of(scan_daily_bars(merged, params), info, params)

    return compute


def _refreshed(spark: SparkSession, data_dir: str, job: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One output of the feed and stored bars of ``data_dir``; all outputs share the merged store, and all feeds the copy
    of the stored bars. When the stored bars or their number of buckets change, all start afresh."""
    path = f"{data_dir.rstrip('/')}/daily_bars.parquet"
    hadoop_path, fs = file_system(spark, path)
    buckets = 1 + fs.getContentSummary(hadoop_path).getLength() // BUCKET_BYTES
    bars = f"{input_tag(data_dir)}/bars-{_state_of(spark, path)}-{buckets}"
    root = f"{bars}/{_feed_name(spark, data_dir)}"
    stored = read_table(spark, data_dir, "daily_bars")
    return refresh_stream(spark, _feed_of(spark, data_dir), stored, compute, f"{root}/{job}", f"{root}/store", f"{bars}/base", buckets)


def refresh_reports(spark: SparkSession, data_dir: str, params: AnalysisParams = FEED_PARAMS) -> DataFrame:
    """Weekly reports of every symbol the feed touched, kept current on the merged store."""
    return _refreshed(spark, data_dir, "reports", report_refresher(params))


def refresh_overview(spark: SparkSession, data_dir: str, params: AnalysisParams = FEED_PARAMS) -> DataFrame:
    """Dashboard rows of every symbol the feed touched, kept current on the merged store."""
    return _refreshed(spark, data_dir, "overview", overview_refresher(read_table(spark, data_dir, "security_info"), params))
