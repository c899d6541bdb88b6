"""Distribution statistics that stay distributed for groups of any size.

``exact_median`` never gathers a group in one task, however few groups there are. Equal values are
counted first, which combines map-side. The counts are range-sorted by group and value, so a group
spreads over as many files as it needs. Sums per file then tell which file holds the middle ranks, and only
that file's part of the group is ranked value by value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlens.storage import write_and_read

SKETCH_ACCURACY = 10_000


def exact_median(values: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    ``values`` must hold no NULL in ``value``. Returns ``keys`` + ``alias``.
    """
    counted = values.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranged = write_and_read(counted.repartitionByRange(*keys, "_v"), "medians", uuid.uuid4().hex)
    ranged = ranged.select("*", F.col("_metadata.file_name").alias("_file"))
    parts = ranged.groupBy(*keys, "_file").agg(F.sum("_c").alias("_n"), F.min("_v").alias("_least"))
    group = Window.partitionBy(*keys)
    parts = parts.select(
        *keys,
        "_file",
        "_n",
        (F.sum("_n").over(group.orderBy("_least")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(group).alias("_all"),
    )
    # 1-based ranks of the two middle values.
    parts = parts.withColumns({"_r1": F.floor((F.col("_all") + 1) / 2), "_r2": F.ceil((F.col("_all") + 1) / 2)})
    middle = parts.where("_r2 > _before AND _r1 <= _before + _n")
    ranks = Window.partitionBy(*keys, "_file").orderBy("_v")
    upto = ranged.join(middle, [*keys, "_file"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(ranks))
    hits = (F.col("_upto") >= F.col("_r1")) & (F.col("_upto") - F.col("_c") < F.col("_r2"))
    low = F.min("_v").cast("double")
    return upto.where(hits).groupBy(*keys).agg(((low + F.max("_v")) / F.lit(2.0)).alias(alias))


def approx_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    quantiles: tuple[float, ...] = (0.05, 0.5, 0.95),
    names: tuple[str, ...] = ("p05", "p50", "p95"),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact count ``n`` and sketch quantiles per group (rank error at most ``n / accuracy``).

    ``percentile_approx`` keeps a fixed-size summary per group and merges the
    summaries map-side, so hot groups cost no more memory than small ones.
    """
    v = F.col(value)
    out = values.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(quantiles), accuracy).alias("_q")
    )
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
