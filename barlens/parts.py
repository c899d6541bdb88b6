"""Tables kept in parts, so that an update rewrites only what it changes.

A part holds the rows of one bucket of symbols and one year. Every version of a table writes the parts it changes into
a folder of its own, then a list of all parts that make up the table from then on. A reader goes by the newest
list, so it never sees a version that is half written, and a repeated update starts from the list before its own.

Parts that no newer list names are superseded. The library removes those that the same run made. Older ones
stay, as other readers may still hold their list; :func:`superseded_parts` names them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlens.storage import exists, file_system, subfolders

KEYS = ("bucket", "year")
#: Stored bytes of a table for each bucket. One task merges and writes a part, so this bounds the memory it takes: a
#: part's bars need many times their stored size there, and a feed may add as many again to the latest year.
BUCKET_BYTES = 16 << 20

Parts = dict[tuple[int, int], str]  # (bucket, year) -> folder


def bucket_of(symbol: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def with_part(rows: DataFrame, buckets: int, date: str = "date") -> DataFrame:
    """The rows with the ``bucket`` and ``year`` of their part."""
    return rows.withColumn("bucket", bucket_of("symbol", buckets)).withColumn("year", F.year(date))


@dataclass
class PartTable:
    """A table in parts below ``root``. ``base`` may be another one, whose newest version this one starts from."""

    spark: SparkSession
    root: str
    schema: StructType
    base: PartTable | None = None
    made: set[str] = field(default_factory=set)

    def last_version(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one below ``before``."""
        found = [int(name) for name in subfolders(self.spark, f"{self.root}/parts")]
        found = sorted((v for v in found if before is None or v < before), reverse=True)
        return next((v for v in found if exists(self.spark, f"{self.root}/parts/{v:010d}/_SUCCESS")), None)

    def parts(self, before: int | None = None) -> Parts:
        """The parts that make up the newest version (below ``before``); their number is all that the driver holds."""
        version = self.last_version(before)
        if version is None:
            return self.base.parts() if self.base else {}
        rows = self.spark.read.schema("bucket int, year int, folder string").parquet(f"{self.root}/parts/{version:010d}").collect()
        return {(r["bucket"], r["year"]): r["folder"] for r in rows}

    def read(self, parts: Parts) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts.values())

    def write(self, rows: DataFrame, version: int, replaced: set[tuple[int, int]] | None = None) -> None:
        """Write ``rows`` (with ``bucket`` and ``year``) as the parts ``replaced``, and all other parts as they were.

        Without ``replaced``, the rows are the whole table. A part in ``replaced`` without rows goes. A repeated write
        replaces what the same version wrote before.
        """
        before = {} if replaced is None else self.parts(before=version)
        # A task for each part: with a fixed number of tasks, each would get more parts as the table grows.
        tasks = max(1, rows.select(*KEYS).distinct().count() if replaced is None else len(replaced))
        data = f"{self.root}/data/{version:010d}"
        rows.select(*self.schema.names, *KEYS).repartition(tasks, *KEYS).write.mode("overwrite").partitionBy(*KEYS).parquet(data)
        pattern, fs = file_system(self.spark, f"{data}/bucket=*/year=*")
        written = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
        new = {tuple(int(name.split("=")[1]) for name in folder.split("/")[-2:]): folder for folder in written}
        parts = {key: folder for key, folder in before.items() if key not in (replaced or ())} | new
        listed = self.spark.createDataFrame([(*key, folder) for key, folder in parts.items()], "bucket int, year int, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/parts/{version:010d}")
        self.made.update(written)

    def drop_superseded(self, before: int | None = None) -> None:
        """Remove parts that this object wrote and that the newest version (below ``before``) doesn't hold any more."""
        for folder in self.made - set(self.parts(before).values()) if self.made else ():
            path, fs = file_system(self.spark, folder)
            fs.delete(path, True)
            self.made.discard(folder)


def superseded_parts(table: PartTable) -> list[str]:
    """Folders below the table's own root that its newest version doesn't hold: free to remove once no reader is left."""
    pattern, fs = file_system(table.spark, f"{table.root}/data/*/bucket=*/year=*")
    return sorted({status.getPath().toString() for status in fs.globStatus(pattern) or []} - set(table.parts().values()))
