"""Least squares over many rows in many groups, each of which has a constant of its own."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Inputs whose correlations have a lesser eigenvalue than this are taken as dependent.
INDEPENDENT = 1e-10


def effects_within_groups(df: DataFrame, target: str, inputs: Sequence[str], groups: Sequence[str]) -> tuple[list[float] | None, int]:
    """How ``target`` changes with each input, the others held fixed, and the number of rows.

    The groups' constants are swept out: what counts are the covariances within
    each group, added up over the groups.  That is one aggregation; only the sums for each pair of columns reach the driver.
    No effects are returned if the rows don't determine them.  The columns must
    hold no NULLs.
    """
    k = len(inputs)
    pairs = [(i, j) for i in range(k) for j in range(i, k + 1)]
    names = [*inputs, target]
    # A group has few rows beside its many sums, so rows travel, not partial sums.
    together = df.select(*groups, *names).repartition(*groups)
    numbers = together.select(*groups, *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(names)))
    within = [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs]
    per_group = numbers.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *within)
    sums = per_group.agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i, j in pairs)).first()
    if not sums.n:
        return None, 0
    matrix = np.zeros((k, k + 1))
    for i, j in pairs:
        matrix[i, j] = sums[f"c{i}_{j}"]
        if j < k:
            matrix[j, i] = matrix[i, j]
    spread = np.sqrt(np.diag(matrix))
    if not spread.all():
        return None, sums.n
    likeness = matrix[:, :k] / np.outer(spread, spread)
    if np.linalg.eigvalsh(likeness)[0] < INDEPENDENT:
        return None, sums.n
    return (np.linalg.solve(likeness, matrix[:, k] / spread) / spread).tolist(), sums.n
