"""Solve many sparse linear systems at once with the Jacobi-preconditioned conjugate gradient method.

Each system is a group of terms (row, column, coefficient, constant). For each equation ``row``,
the sum of coefficient * value[column] over that row's terms equals the sum of their constants.
The matrix must be symmetric and positive definite.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyforge.operators.joins import lookup
from tallyforge.sources.scratch import IterationState, materialize

TERM_COLUMNS = ["row", "column", "coefficient", "constant"]
MAX_TASK_TERMS = 1_000_000
MAX_ITERATIONS = 10_000
TOLERANCE = 1e-13

_NOT_CONVERGED_MESSAGE = (
    "the equations did not converge; is the matrix symmetric and positive definite?"
)


def solve_systems(
    terms: DataFrame, keys: Sequence[str], max_task_terms: int = MAX_TASK_TERMS
) -> DataFrame:
    """Solve each system and return one ``value`` per ``row``. Reads ``terms`` several times.

    A system with up to ``max_task_terms`` terms is solved in a single task. Larger systems are
    solved together across the cluster using iterative joins.
    """
    large_keys = (
        terms.groupBy(*keys).count().where(col("count") > max_task_terms).drop("count")
    )
    if large_keys.isEmpty():
        return _solve_in_tasks(terms, keys)
    small_terms = lookup(terms, large_keys, keys, "left_anti")
    large_terms = materialize(
        lookup(terms, large_keys, keys, "left_semi"), "large-systems"
    )
    return _solve_in_tasks(small_terms, keys).unionByName(
        _solve_with_joins(large_terms, keys)
    )


def _solve_in_tasks(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    def solve(system: pd.DataFrame) -> pd.DataFrame:
        equations = system.drop_duplicates("row")[[*keys, "row"]]
        unknowns = pd.Index(equations["row"])
        row = unknowns.get_indexer(system["row"])
        column = unknowns.get_indexer(system["column"])
        coefficient = system["coefficient"].to_numpy(float)
        diagonal = np.bincount(row, coefficient * (row == column))
        residual = np.bincount(row, system["constant"].to_numpy(float))
        solution = np.zeros(len(unknowns))
        direction = residual / diagonal
        for _ in range(MAX_ITERATIONS):
            if np.abs(residual / diagonal).max() < TOLERANCE:
                return equations.assign(value=solution)
            matvec = np.bincount(row, coefficient * direction[column])
            error = residual @ (residual / diagonal)
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            direction = (
                residual / diagonal
                + residual @ (residual / diagonal) / error * direction
            )
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)

    schema = terms.select(*keys, "row", lit(0.0).alias("value")).schema
    return terms.groupBy(*keys).applyInPandas(solve, schema)


def _solve_with_joins(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    equation_keys = [*keys, "row"]
    coefficient, diagonal, solution, residual, direction, matvec = map(
        col, ("coefficient", "diagonal", "value", "residual", "direction", "image")
    )
    unknowns = (
        terms.groupBy(*equation_keys)
        .agg(
            F.sum(when(col("row") == col("column"), coefficient)).alias("diagonal"),
            F.sum("constant").alias("residual"),
        )
        .withColumns({"value": lit(0.0), "direction": residual / diagonal})
    )
    state = IterationState("equations")
    for _ in range(MAX_ITERATIONS):
        directions = unknowns.select(*keys, col("row").alias("column"), "direction")
        matvec_df = (
            lookup(terms, directions, [*keys, "column"])
            .groupBy(*equation_keys)
            .agg(F.sum(coefficient * direction).alias("image"))
        )
        # Compute all inner products in one pass, including those needed for the next error.
        unknowns, metrics = state.save(
            lookup(unknowns, matvec_df, equation_keys),
            worst=F.max(F.abs(residual / diagonal)),
            error=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            spread=F.sum(matvec * matvec / diagonal),
        )
        if metrics["worst"] < TOLERANCE:
            return unknowns.select(*equation_keys, "value")
        step_size = metrics["error"] / metrics["curvature"]
        next_error = (
            metrics["error"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["spread"]
        )
        next_residual = residual - step_size * matvec
        unknowns = unknowns.select(
            *equation_keys,
            "diagonal",
            (solution + step_size * direction).alias("value"),
            next_residual.alias("residual"),
            (
                next_residual / diagonal + next_error / metrics["error"] * direction
            ).alias("direction"),
        )
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
