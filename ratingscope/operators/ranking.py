"""Top-N per group.

`row_number()` over a window partitioned by the group and filtered to `<= n`
is planned by Spark as a `WindowGroupLimit`: each task keeps only its own top
n per group before the shuffle, so a group holding a third of all rows sends
at most n rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by `order`; ties must be broken by `order` itself."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
