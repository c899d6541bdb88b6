"""Readers for the input tables, by folder and table name, in Parquet, CSV or JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.sources.schemas import TABLES

FORMATS = ("parquet", "csv", "json")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``data_dir``: ``<name>.<fmt>``, one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known input tables with its fixed schema.

    The schema is given, never inferred, whatever the format: CSV files carry
    a header row, JSON files one object per line. Values that do not fit a
    column's type read as NULL.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported table format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.schema(TABLES[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(data_dir, name, fmt))
