"""Increments of the exported indicator history, instead of a new export after every delivery of bars.

An increment is two tables: the symbols with a changed week, each with the first one, and their rows from that
week on. Nothing that was exported is written again. Readers lay the increments over the export (:func:`last_export`), and
the next increment continues from there. It reads only the symbols that deliveries touched, from the first touched week on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barlens.functions import week_end
from barlens.operators import indicators as ind
from barlens.operators.merge import merge_bars
from barlens.operators.resample import weekly_bars
from barlens.params import FEED_PARAMS, STORE_PARAMS, AnalysisParams
from barlens.plans.reports import HISTORY_COLUMNS, RESUME_COLUMNS, export_indicator_history, export_indicators, history_name
from barlens.sources.bars import scan_daily_bars
from barlens.sources.feed import valid_feed_bars
from barlens.sources.tables import read_table, table_path
from barlens.storage import exists, input_tag, materialize, modified_at, subfolders, work_path, write_and_read

BAR = ("open", "high", "low", "close", "volume")


def first_changes(history: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per symbol whose weekly bars differ from the history's: ``symbol, first_week``, the earliest week that is
    new, gone or has another bar."""
    old = history.select("symbol", "week_end", F.struct(*BAR).alias("old"))
    new = weekly.select("symbol", "week_end", F.struct(*BAR).alias("new"))
    differ = old.join(new, ["symbol", "week_end"], "full").where("NOT (old <=> new)")
    return differ.groupBy("symbol").agg(F.min("week_end").alias("first_week"))


def changed_rows(history: DataFrame, weekly: DataFrame, changes: DataFrame, params: AnalysisParams) -> DataFrame:
    """The history's new rows of the symbols in ``changes``, from their first changed week on.

    The sliding windows start from as many earlier weekly bars as the longest of them needs, the averages from
    their state in the history's last unchanged week.
    """
    symbol = Window.partitionBy("symbol")
    numbered = weekly.join(changes, "symbol").withColumn("n", F.row_number().over(symbol.orderBy("week_end")))
    start = F.min(F.when(F.col("week_end") >= F.col("first_week"), F.col("n"))).over(symbol)
    recent = numbered.withColumn("start", start).where(F.col("n") >= F.col("start") - ind.window_reach(params)).drop("n", "start")
    windowed = ind.add_window_indicators(recent, params).where("week_end >= first_week")
    unchanged = history.join(changes, "symbol").where("week_end < first_week")
    states = unchanged.groupBy("symbol").agg(F.max_by(ind.saved_state(), "week_end").alias("before"))
    rows = ind.add_ema_family(windowed.join(states, "symbol", "left"), params, resumable=True)
    return rows.withColumn("year", F.year("week_end")).select(*HISTORY_COLUMNS, *RESUME_COLUMNS)


def with_increments(history: DataFrame, changes: DataFrame, rows: DataFrame) -> DataFrame:
    """The history after the increments in ``changes`` and ``rows``, told apart by ``version``, later ones greater.

    A row holds until a later increment changes its symbol from the row's week or an earlier one on.
    """
    cuts = changes.groupBy("symbol").agg(F.collect_list(F.struct("version", "first_week")).alias("cuts"))
    every = history.withColumn("version", F.lit("")).unionByName(rows.select(*history.columns, "version"))
    replaced = F.expr("exists(cuts, c -> c.version > version AND c.first_week <= week_end)")
    return every.join(cuts, "symbol", "left").where(~F.coalesce(replaced, F.lit(False))).select(*history.columns)


def increments_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "exports", input_tag(data_dir), "indicator_history_increments")


def export_versions(spark: SparkSession, data_dir: str, params: AnalysisParams) -> tuple[str, list[str]]:
    """The folder of the full export of the stored bars, and the versions of the increments since, oldest first.

    The bars are exported first if they never were, or if they are newer than the export and all increments.
    """
    full, root = work_path(spark, "exports", history_name(data_dir, params)), increments_path(spark, data_dir)
    written = lambda folder: modified_at(spark, f"{folder}/_SUCCESS") if exists(spark, f"{folder}/_SUCCESS") else -1
    exported = written(full)
    # An increment's changes are written last.
    made = {name.removeprefix("version="): written(f"{root}/changes/{name}") for name in subfolders(spark, f"{root}/changes")}
    made = {version: at for version, at in made.items() if at > exported >= 0}
    if max([exported, *made.values()]) <= modified_at(spark, table_path(data_dir, "daily_bars")):
        export_indicator_history(spark, data_dir, params)
        made = {}
    return full, sorted(made)


def _changes_of(spark: SparkSession, data_dir: str, versions: list[str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], "symbol string, first_week date, version string")
    root = f"{increments_path(spark, data_dir)}/changes"
    reader = spark.read.schema("symbol string, first_week date, version string").option("basePath", root)
    return reader.parquet(*[f"{root}/version={v}" for v in versions])


def _export_at(spark: SparkSession, data_dir: str, full: str, versions: list[str]) -> DataFrame:
    """The full export with the given increments."""
    history = spark.read.parquet(full)
    if not versions:
        return history
    root = f"{increments_path(spark, data_dir)}/rows"
    reader = spark.read.schema(StructType([*history.schema, StructField("version", StringType())])).option("basePath", root)
    rows = reader.parquet(*[f"{root}/version={v}" for v in versions])
    return with_increments(history, _changes_of(spark, data_dir, versions), rows)


def last_export(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    """The exported history as it is now."""
    return _export_at(spark, data_dir, *export_versions(spark, data_dir, params))


def touched_weeks(stored: DataFrame, valid_feed: DataFrame, earlier: DataFrame, exported_to: dt.date) -> DataFrame:
    """Per symbol that may have changed since the export: ``symbol, from_week``, the first week that may have.

    The feed, stored bars that are newer than the export, and ``earlier`` increments, whose bars a later feed may lack,
    can change a week.
    """
    newer = stored.where(F.col("date") > F.lit(exported_to))
    weeks = [bars.select("symbol", week_end("date").alias("week")) for bars in (valid_feed, newer)]
    weeks = weeks[0].unionByName(weeks[1]).unionByName(earlier.select("symbol", F.col("first_week").alias("week")))
    return weeks.groupBy("symbol").agg(F.min("week").alias("from_week"))


def indicator_history_increment(
    spark: SparkSession, data_dir: str, before: AnalysisParams = STORE_PARAMS, now: AnalysisParams = FEED_PARAMS
) -> DataFrame:
    """Bring the exported history up to date with the vendor feed and return the rows that are new or replaced.

    They are written beside the export. A rerun without a new delivery compares with the same history as the run
    before, so it finds the same and writes the same increment again.
    """
    full, versions = export_versions(spark, data_dir, before)
    root, as_of = increments_path(spark, data_dir), now.as_of.isoformat()
    delivered = max(modified_at(spark, table_path(data_dir, name)) for name in ("daily_bars", "bar_feed"))
    if versions and versions[-1].endswith(as_of) and modified_at(spark, f"{root}/changes/version={versions[-1]}/_SUCCESS") > delivered:
        version = versions.pop()
    else:
        number = max([int(name.removeprefix("version=").split("_")[0]) for name in subfolders(spark, f"{root}/rows")], default=0) + 1
        version = f"{number:08d}_{as_of}"
    stored, feed = read_table(spark, data_dir, "daily_bars"), valid_feed_bars(read_table(spark, data_dir, "bar_feed"))
    touched = materialize(touched_weeks(stored, feed, _changes_of(spark, data_dir, versions), before.as_of))
    history = _export_at(spark, data_dir, full, versions).join(touched, "symbol")
    recent = stored.join(touched, "symbol").where(week_end("date") >= F.col("from_week"))
    renewed = weekly_bars(scan_daily_bars(merge_bars(recent, feed), now))
    weekly = materialize(history.where("week_end < from_week").select(*renewed.columns).unionByName(renewed))
    history = history.drop("from_week")
    changes = materialize(first_changes(history, weekly))
    path = export_indicators(changed_rows(history, weekly, changes, now), f"{input_tag(data_dir)}/indicator_history_increments/rows/version={version}")
    write_and_read(changes, "exports", input_tag(data_dir), "indicator_history_increments", "changes", f"version={version}")
    # With the schema given, an increment without rows can be read too.
    return spark.read.schema(history.schema).parquet(path).select(*HISTORY_COLUMNS)
