"""Block-preconditioned conjugate gradient solver for large sparse linear systems."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-10
MAX_ITERATIONS = 1000
_BLOCK_TOLERANCE = 1e-14

_VARIABLE_KEY = ["node", "system"]


def solve_linear_systems(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the `solution` per `node` and `system` for a symmetric positive definite matrix.

    `matrix` has columns (node, block, other, other_block, weight), and `targets` has (node, block,
    system, target) with one system per right-hand side. Each block is solved independently and
    must fit in one task. If the matrix is block diagonal, those solutions are the result;
    otherwise they precondition a distributed conjugate gradient iteration.
    """
    is_within_block = col("block") == col("other_block")
    block_diagonal = matrix.where(is_within_block).select(
        "block", "node", "other", "weight"
    )
    state = targets.select(
        *_VARIABLE_KEY,
        "block",
        lit(0.0).alias("solution"),
        col("target").cast("double").alias("residual"),
        lit(0.0).alias("direction"),
    )
    if matrix.where(~is_within_block).isEmpty():
        return _apply_block_preconditioner(block_diagonal, state).select(
            *_VARIABLE_KEY, col("correction").alias("solution")
        )

    sq_norms = []
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            _apply_block_preconditioner(block_diagonal, state), "equations"
        )
        sq_norms.append(_dot_product(state, "residual", "correction"))
        if sq_norms[-1] <= TOLERANCE**2 * sq_norms[0]:
            return state.select(*_VARIABLE_KEY, "solution")
        beta = sq_norms[-1] / sq_norms[-2] if len(sq_norms) > 1 else 0.0
        state = state.withColumn(
            "direction", col("correction") + beta * col("direction")
        )
        state = materialize(
            _add_matrix_vector_product(matrix, state.drop("correction")), "equations"
        )
        step_size = sq_norms[-1] / _dot_product(state, "direction", "image")
        state = state.withColumns(
            {
                "solution": col("solution") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("image"),
            }
        ).drop("image")
    raise ArithmeticError(f"No solution within {MAX_ITERATIONS} iterations.")


def _dot_product(state: DataFrame, left_col: str, right_col: str) -> float:
    return state.agg(F.sum(col(left_col) * col(right_col))).first()[0]


def _add_matrix_vector_product(matrix: DataFrame, state: DataFrame) -> DataFrame:
    """Add the product of the matrix and `direction` as the `image` column."""
    directions = state.select(col("node").alias("other"), "system", "direction")
    product = F.sum(col("weight") * col("direction")).alias("image")
    terms = salted_join(matrix, directions, ["other"], salt="node")
    return state.join(terms.groupBy(*_VARIABLE_KEY).agg(product), _VARIABLE_KEY)


def _apply_block_preconditioner(
    block_diagonal: DataFrame, state: DataFrame
) -> DataFrame:
    """Solve each block independently against its residual and add the result as `correction`."""
    output_schema = state.withColumn("correction", lit(0.0)).schema
    blocks = state.groupBy("block").cogroup(block_diagonal.groupBy("block"))
    return blocks.applyInPandas(_solve_block, output_schema)


def _solve_block(state: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    node_idx, nodes = pd.factorize(state["node"])
    row_idx = nodes.get_indexer(entries["node"])
    col_idx = nodes.get_indexer(entries["other"])
    weight = entries["weight"].to_numpy()
    correction = np.zeros(len(state))
    for system_rows in state.groupby("system").indices.values():
        residual = np.bincount(
            node_idx[system_rows], state["residual"].to_numpy()[system_rows], len(nodes)
        )
        solution = np.zeros(len(nodes))
        direction = residual.copy()
        sq_norm = residual @ residual
        threshold = _BLOCK_TOLERANCE**2 * sq_norm
        while sq_norm > threshold:
            product = np.bincount(row_idx, weight * direction[col_idx], len(nodes))
            step_size = sq_norm / (direction @ product)
            solution += step_size * direction
            residual -= step_size * product
            prev_sq_norm = sq_norm
            sq_norm = residual @ residual
            direction = residual + sq_norm / prev_sq_norm * direction
        correction[system_rows] = solution[node_idx[system_rows]]
    return state.assign(correction=correction)
