"""Least-squares fit of additive fixed effects with one high-cardinality factor.

That factor is eliminated from the normal equations (Frisch-Waugh), and the reduced system is solved
by conjugate gradients. The solver is matrix-free: each iteration is one pass over the matrix's
terms, and the driver holds only a few values per level of the remaining factors.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
)

from friperie.functions.expressions import constant
from friperie.operators.joins import join_lookup
from friperie.operators.ranking import with_rank
from friperie.sources.scratch import checkpoint, materialize

# Convergence threshold for the absolute mean residual of every level.
_TOLERANCE = 1e-11


def fit_effects(
    cells: DataFrame, absorbed_factor: str, factors: Sequence[str]
) -> DataFrame:
    """Add `fitted`, the sum of the estimated effects of `absorbed_factor` and each of `factors`.

    `cells` must have one row per combination of non-null levels, with the `weight` (count) and
    `mean` of its observations.
    """
    cells = checkpoint(cells)
    labels = [concat_ws("=", lit(name), name) for name in factors]
    levels = cells.select(explode(array(*labels)).alias("_label")).distinct()
    levels = with_rank(levels, ["_label"], "rank").select(
        "_label", col("rank").cast("int") - 1
    )
    levels = materialize(levels.toDF("_label", "place"), "levels")

    indexed = cells
    index_columns = [f"_{name}_place" for name in factors]
    for label, index_column in zip(labels, index_columns):
        indexed = join_lookup(
            indexed.withColumn("_label", label),
            levels.toDF("_label", index_column),
            ["_label"],
        )
    indexed = materialize(indexed, "cells")
    effects = constant(
        _solve(indexed, absorbed_factor, index_columns).tolist(), "array<double>"
    )
    total_effect = sum(get(effects, index_column) for index_column in index_columns)
    fitted = _absorb(indexed.withColumn("fitted", total_effect), absorbed_factor)
    return fitted.select(*cells.columns, "fitted")


def _absorb(cells: DataFrame, factor: str) -> DataFrame:
    """Offset `fitted` so that each level of `factor` has a weighted mean residual of zero."""
    mean_residual = F.sum(col("weight") * (col("mean") - col("fitted"))) / F.sum(
        "weight"
    )
    offsets = cells.groupBy(factor).agg(mean_residual.alias("_shift"))
    joined = join_lookup(cells, offsets, [factor], "inner")
    return joined.withColumn("fitted", col("fitted") + col("_shift")).drop("_shift")


def _solve(
    cells: DataFrame, absorbed_factor: str, index_columns: Sequence[str]
) -> np.ndarray:
    """Solve the reduced normal equations and return the effects ordered by level index."""
    by_level = _absorb(cells.withColumn("fitted", lit(0.0)), absorbed_factor)
    by_level = by_level.withColumn("level", explode(array(*index_columns)))
    weight = F.sum("weight").cast("double")
    residual = F.sum(col("weight") * (col("mean") - col("fitted")))
    weights, residuals = _collect_sorted_by_level(
        by_level.groupBy("level").agg(weight, residual)
    )

    # The matrix is a sum of rank-one terms, each `factor` times the outer product of its sparse
    # `entries`. One is added per level combination and one subtracted per absorbed level.
    indicators = (
        struct(col(name).alias("level"), lit(1.0).alias("value"))
        for name in index_columns
    )
    combinations = cells.groupBy(*index_columns).agg(weight.alias("factor"))
    corrections = cells.withColumn("level", explode(array(*index_columns)))
    corrections = (
        corrections.groupBy(absorbed_factor, "level")
        .agg(weight.alias("value"))
        .groupBy(absorbed_factor)
    )
    corrections = corrections.agg(
        -len(index_columns) / F.sum("value"), collect_list(struct("level", "value"))
    )
    terms = combinations.select("factor", array(*indicators).alias("entries")).union(
        corrections.drop(absorbed_factor)
    )
    terms = materialize(terms, "terms")

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_literal = constant(vector.tolist(), "array<double>")
        products = transform(
            "entries", lambda entry: vector_literal[entry["level"]] * entry["value"]
        )
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        scaled = terms.withColumn("scale", col("factor") * dot_product)
        by_level = scaled.select("scale", inline("entries")).groupBy("level")
        return _collect_sorted_by_level(
            by_level.agg(F.sum(col("scale") * col("value")))
        )[0]

    return _conjugate_gradients(matvec, residuals, weights)


def _collect_sorted_by_level(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by("level").columns[1:]]


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    residuals: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system, preconditioned by `weights`."""
    solution = np.zeros_like(residuals)
    direction = residuals / weights
    rho = residuals @ direction
    # In exact arithmetic, convergence takes at most one iteration per level.
    for _ in range(10 * len(solution) + 10):
        if np.abs(residuals / weights).max(initial=0) < _TOLERANCE:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residuals = residuals - step_size * product
        rho, rho_prev = residuals @ (residuals / weights), rho
        direction = residuals / weights + rho / rho_prev * direction
    raise RuntimeError("the effects did not settle; are all means finite?")
