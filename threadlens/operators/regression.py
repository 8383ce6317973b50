"""Least squares with one constant per group, from sums that Spark gathers in one pass."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEPENDENT = 1e-10  # smallest eigenvalue of the terms' correlations that determines all coefficients


def fit_within_groups(df: DataFrame, group: str, target: str, terms: list[str]) -> DataFrame:
    """``(term, rows, estimate, std_error)``: effect of each term on ``target`` within the groups of ``df``.

    A constant per group takes up all differences between groups, so only covariances
    within them count.  These are gathered per group and added; what is left to solve
    is as large as the number of terms.  Standard errors assume equal error variance
    and are NULL without a degree of freedom.  If the rows don't determine every
    coefficient, all estimates are NULL.  No column may hold nulls.
    """
    names = [*terms, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    within = df.groupBy(group).agg(F.count("*").alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs])
    sums = within.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("groups"),
                      *[F.coalesce(F.sum(F.col("n") * F.col(f"c{i}_{j}")), F.lit(0.0)).alias(f"c{i}_{j}") for i, j in pairs])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                moments = np.zeros((len(names), len(names)))
                for i, j in pairs:
                    moments[i, j] = moments[j, i] = row[f"c{i}_{j}"]
                xx, xy, yy = moments[:-1, :-1], moments[:-1, -1], moments[-1, -1]
                scale = np.sqrt(np.diag(xx))
                estimate = error = [None] * len(terms)
                if scale.min() > 0 and np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] > INDEPENDENT:
                    inverse = np.linalg.inv(xx / np.outer(scale, scale)) / np.outer(scale, scale)
                    estimate = inverse @ xy
                    free = row["rows"] - row["groups"] - len(terms)
                    if free > 0:
                        error = np.sqrt(max(yy - estimate @ xy, 0.0) / free * np.diag(inverse))
                yield pd.DataFrame({"term": terms, "rows": int(row["rows"]), "estimate": pd.Series(estimate, dtype=object),
                                    "std_error": pd.Series(error, dtype=object)})

    return sums.mapInPandas(solve, "term string, rows long, estimate double, std_error double")
