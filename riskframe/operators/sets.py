"""Set operations: appending parts and stacking tagged results."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_parts(*dfs: DataFrame) -> DataFrame:
    """Append parts by column name, keeping duplicate rows."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def stack_tagged(named_dfs: Mapping[str, DataFrame], tag: str = "model") -> DataFrame:
    """Label each result with its name in column ``tag`` and stack them."""
    parts = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in named_dfs.items()]
    return append_parts(*parts)
