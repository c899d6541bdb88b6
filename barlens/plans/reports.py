"""Report documents and exported tables: Markdown, JSON lines and the indicator history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions import rnd
from barlens.operators import indicators as ind
from barlens.operators import scoring
from barlens.params import STORE_PARAMS, AnalysisParams
from barlens.plans.requests import REPORT, resolve_entries
from barlens.plans.technical import stored_bars, stored_weekly
from barlens.sources.tables import read_table
from barlens.sources.watchlists import watchlist_entries
from barlens.storage import input_tag, materialize, work_path, write_and_read

def _num(c: str, digits: int = 2) -> Column:
    """A number with ``digits`` places (half-to-even on the value) and no separators, or n/a when missing."""
    return F.when(F.col(c).isNull(), "n/a").otherwise(F.format_string(f"%.{digits}f", rnd(c, digits)))


def markdown_of(report: DataFrame, as_of) -> Column:
    """Markdown text of one report row (columns of ``analyze`` plus ``symbol``): verdict first, then what it rests on."""
    readings = {
        "Trend of the averages": F.col("ma_trend"),
        "MACD": F.col("macd_signal"),
        "RSI": _num("rsi"),
        "Volume": F.col("volume_status"),
    }
    return F.concat_ws(
        "\n",
        F.concat(F.lit("## "), "symbol", F.lit(": "), "recommendation", F.lit(", score "), F.col("score").cast("string"), F.lit(" of 100")),
        F.lit(""),
        F.concat(F.lit("Weekly close "), _num("price"), F.lit(", a change of "), _num("price_change"), F.lit(f" % on the week. Data up to {as_of.isoformat()}.")),
        F.lit(""),
        F.lit("| Indicator | Reading |"),
        F.lit("| --- | --- |"),
        *[F.concat(F.lit(f"| {name} | "), F.coalesce(value.cast("string"), F.lit("n/a")), F.lit(" |")) for name, value in readings.items()],
        F.lit(""),
    )


def report_markdown(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Write the Markdown documents (table and text files) and return the document table."""
    tag = input_tag(data_dir)
    docs = write_and_read(markdown_documents(spark, data_dir, params), "exports", tag, "report_markdown", "table")
    write_markdown(docs, tag)
    return docs


def markdown_documents(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Markdown documents: one per watchlist entry report, and one per watchlist.

    Columns: ``kind`` ('report' or 'watchlist'), ``list_id``, ``position``
    (NULL for the watchlist document), ``symbol`` and ``markdown``. A watchlist
    document joins its reports in list order under one title; entries that
    cannot be analysed only appear there, as a one-line status. Use
    :func:`write_markdown` to save them as text files.
    """
    entries = watchlist_entries(read_table(spark, data_dir, "watchlist_text"))
    rows = resolve_entries(entries, read_table(spark, data_dir, "daily_bars"), params)
    status_line = F.concat(F.lit("## "), F.col("entry"), F.lit(": no report ("), F.col("status"), F.lit(")\n"))
    doc = F.when(F.col("status") == "ok", markdown_of(rows, params.as_of)).otherwise(status_line)
    # Both the entry documents and the watchlist documents are built from these rows: computed once.
    per_entry = materialize(rows.select("list_id", "position", "symbol", "status", doc.alias("markdown")))
    # Each list's documents are ordered by position inside the list's own group.
    per_list = per_entry.groupBy("list_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "markdown"))).alias("_docs")
    )
    joined = F.array_join(F.transform("_docs", lambda d: d["markdown"]), "\n")
    lists = per_list.select(
        F.lit("watchlist").alias("kind"),
        "list_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("symbol"),
        F.concat(F.lit("# Watchlist "), F.col("list_id"), F.lit("\n\n"), joined).alias("markdown"),
    )
    reports = per_entry.where(F.col("status") == "ok").select(
        F.lit("report").alias("kind"), "list_id", "position", "symbol", "markdown"
    )
    return reports.unionByName(lists)


def write_markdown(documents: DataFrame, name: str) -> None:
    """Save the Markdown documents under ``exports/<name>/report_markdown/documents``.

    One JSON object per document and line (its text escaped inside the
    string), in one folder per kind. A folder or file per watchlist would
    create one tiny file per list, which does not hold at millions of lists.
    """
    path = work_path(documents.sparkSession, "exports", name, "report_markdown", "documents")
    documents.select("kind", "list_id", "position", "symbol", "markdown").write.mode("overwrite").partitionBy(
        "kind"
    ).json(path)


WEEKLY_DATA_COLUMNS = tuple(c for c in ind.INDICATOR_TABLE_COLUMNS if c != "symbol")


def report_json(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Write one JSON object per symbol as JSON lines and return the (symbol, json) table."""
    tag = input_tag(data_dir)
    objects = write_and_read(report_objects(spark, data_dir, params), "exports", tag, "report_json", "table")
    write_json_lines(objects, tag)
    return objects


def report_objects(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """One JSON object per symbol: the report with its weekly history, or an error object.

    One aggregation per symbol over the scored indicator rows yields both the
    weekly history (gathered in week order; one symbol's weeks are bounded by
    the calendar) and the last row the report is read from.
    """
    bars = stored_bars(spark, data_dir, params)
    frame = scoring.scored(ind.indicator_frame(stored_weekly(spark, data_dir, params), params))
    week_fields = [
        F.date_format("week_end", "yyyy-MM-dd").alias("week_end") if c == "week_end" else F.col(c)
        for c in WEEKLY_DATA_COLUMNS
    ]
    last = F.struct("k", F.col("close").alias("price"), *[c for c in REPORT if c != "price"])
    per_symbol = frame.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.col("week_end").alias("_order"), *week_fields))).alias("_h"),
        F.max_by(last, "week_end").alias("_last"),
    )
    weekly_data = F.transform("_h", lambda r: r.dropFields("_order"))
    rows = bars.select("symbol").distinct().join(per_symbol, "symbol", "left")
    body = F.to_json(
        F.struct(*[F.col(f"_last.{c}").alias(c) for c in REPORT], weekly_data.alias("weekly_data")),
        {"ignoreNullFields": "false"},
    )
    error = F.to_json(F.struct(F.lit("not enough weekly bars to analyse").alias("error")))
    ok = F.coalesce(F.col("_last.k") >= 2, F.lit(False))
    return rows.select("symbol", F.when(ok, body).otherwise(error).alias("json"))


def write_json_lines(reports: DataFrame, name: str) -> None:
    """Save report objects as JSON lines (one object per line) under ``exports/<name>/report_json/lines``."""
    path = work_path(reports.sparkSession, "exports", name, "report_json", "lines")
    reports.select("json").write.mode("overwrite").text(path)


def export_indicators(frame: DataFrame, name: str) -> str:
    """Write an indicator table partitioned by year, sorted by symbol inside each file.

    The indicator rows arrive hash-partitioned by symbol from the EMA fold, so
    no further shuffle (or range sampling, which would recompute the whole
    pipeline) is needed: each task writes one file per year, sorted by
    symbol, so readers prune years by folder and symbols by row-group
    statistics. The write replaces what the folder ``exports/<name>`` under
    the work root held, so a rerun for the same ``as_of`` never appends
    duplicates. Returns that folder.
    """
    path = work_path(frame.sparkSession, "exports", name)
    (
        frame.sortWithinPartitions("year", "symbol", "week_end")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )
    return path


HISTORY_COLUMNS = (
    "symbol",
    "week_end",
    "year",
    "close",
    *[c for c in ind.INDICATOR_COLUMNS],
)


#: What the written history holds besides: the rest of the weekly bars, to find later changes, and the state
#: that the averages continue from.
RESUME_COLUMNS = ("open", "high", "low", "volume", "ema_fast", "ema_slow")


def history_name(data_dir: str, params: AnalysisParams) -> str:
    """The folder of the exported history, under ``exports`` in the work folder."""
    return f"{input_tag(data_dir)}/indicator_history_as_of={params.as_of.isoformat()}"


def export_indicator_history(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS
) -> DataFrame:
    """Write the full weekly indicator history and return the table read back.

    The written table also has the ``RESUME_COLUMNS``, so that it can be brought up to date later.
    """
    windowed = ind.add_window_indicators(stored_weekly(spark, data_dir, params), params)
    table = ind.add_ema_family(windowed, params, resumable=True).withColumn("year", F.year("week_end"))
    path = export_indicators(table.select(*HISTORY_COLUMNS, *RESUME_COLUMNS), history_name(data_dir, params))
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
