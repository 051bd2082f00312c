"""Row counts and null profiles.

A profile computes every column's null count in one aggregation, so the table
is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """``(column_name, dtype, n_rows, null_count, null_pct)`` per column, from
    a single pass.  Empty strings are not NULL; null_pct is NULL for an empty
    table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("dtype"),
                                 F.col(f"n{i}").cast("long").alias("null_count"))
                        for i, (c, t) in enumerate(df.dtypes)])
    out = counts.select(F.col("n_rows").cast("long").alias("n_rows"), F.inline(entries))
    pct = F.try_divide(F.col("null_count") * F.lit(100.0), F.col("n_rows").cast("double"))
    cols = [F.col("column_name"), F.col("dtype"), F.col("n_rows"), F.col("null_count"), pct.alias("null_pct")]
    if table_name is not None:
        cols.insert(0, F.lit(table_name).alias("table_name"))
    return out.select(*cols)
