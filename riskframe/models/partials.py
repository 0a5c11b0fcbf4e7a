"""Element-wise sums of per-task vectors, merged in parallel.

Distributed solvers here emit one vector of partial sums per task. An
aggregate without grouping would merge every task's vector in one final
task; instead each task cuts its vector into pieces of fixed size, and each
piece is summed as a group of its own. The merge is spread over many tasks
and only the total reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

CHUNK = 2048
PARTIAL = "piece bigint, v array<double>"


def cutter() -> Callable:
    """The function by which a task turns its vector into rows of ``PARTIAL``.

    A nested function travels with the task's code, so executors need not
    have this package.
    """
    size = CHUNK

    def cut(vector):
        import pandas as pd

        starts = range(0, len(vector), size)
        return pd.DataFrame({"piece": list(starts), "v": [vector[i:i + size].tolist() for i in starts]})

    return cut


def sum_vectors(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' vectors of ``size`` doubles, given as rows of ``PARTIAL``."""
    summed = parts.groupBy("piece").agg(Summarizer.sum(array_to_vector("v")).alias("s")).collect()
    out = np.zeros(size)
    for r in summed:
        values = r["s"].toArray()
        out[r["piece"]:r["piece"] + len(values)] = values
    return out
