"""Solver for sparse linear systems of the form x = b + Ax, which arise from random walks.

Nodes are partitioned into blocks, and right-hand sides into batches. In each iteration, every
block solves its local system exactly, given the inflow from other blocks, and propagates the new
iterate to them. On its own this is block Jacobi, which takes hundreds of iterations. To converge
faster, each iterate is built from the combination of recent iterations that minimizes the residual
(Walker and Ni, "Anderson Acceleration for Fixed-Point Iterations", 2011). Blocks exchange the inner
products for that combination along with their flows, so each iteration needs one shuffle and
returns a single scalar to the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.hot_keys import get_shuffle_partitions
from shoptrail.storage.scratch import IterationState, materialize

BLOCK_SIZE = 1024

_MIN_BLOCKS = 2
_BATCH_SIZE = 128
_ITERATION_HISTORY_SIZE = 16
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000

_GROUP_KEYS = ("block", "batch")

# Schema of the messages sent to each (block, batch). The first three kinds hold sparse entries;
# the others hold raw doubles.
#   links      entries of A whose row or column is in the block
#   constants  the block's entries of b
#   solution   the block's entries of x, once its ``change`` is within the tolerance
#   inflow     the contribution of another block's iterate to the nodes in ``rows``
#   products   a block's partial inner products of the latest residual with the earlier ones
#   memory     the block's own recent iteration history
_MESSAGE_FIELDS = {
    "block": "INT",
    "batch": "INT",
    "kind": "STRING",
    "rows": "ARRAY<BIGINT>",
    "columns": "ARRAY<BIGINT>",
    "values": "ARRAY<DOUBLE>",
    "doubles": "BINARY",
    "change": "DOUBLE",
}


class Solution(NamedTuple):
    """The non-zero ``value`` per ``node`` and ``system``, and the iteration count (``sweeps``)."""

    values: DataFrame
    sweeps: int


def solve(
    edges: DataFrame,
    constants: DataFrame,
    nodes: int,
    systems: int = 1,
    block_size: int = BLOCK_SIZE,
) -> Solution:
    """Solve ``x[node] = b[node] + sum(weight * x[source])`` for one or more right-hand sides.

    ``edges`` has columns ``node``, ``source`` and ``weight``. ``constants`` has ``node``,
    ``system`` and ``value``. All inputs must be non-negative, and the powers of the weight matrix
    must converge to zero. A node unreachable from any non-zero constant has a value of exactly 0.

    ``nodes`` and ``systems`` are the node and system counts; IDs start at 0. Blocks hold
    consecutive nodes, so giving the busiest nodes adjacent IDs speeds up convergence.
    """
    num_blocks = max(_MIN_BLOCKS, math.ceil(nodes / block_size))
    num_batches = max(1, math.ceil(systems / _BATCH_SIZE))
    height = max(1, math.ceil(nodes / num_blocks))
    width = max(1, math.ceil(systems / num_batches))
    static_messages = materialize(
        _build_static_messages(edges, constants, height, width, num_batches)
    )
    num_partitions = min(get_shuffle_partitions(edges), num_blocks * num_batches)
    task_id = F.expr(f"block * {num_batches} + batch")
    solve_block = _make_block_solver(num_blocks, height, width)
    schema = ", ".join(map(" ".join, _MESSAGE_FIELDS.items()))

    state = IterationState()
    messages = static_messages
    for iteration in range(1, _MAX_ITERATIONS + 1):
        partitioned = messages.withColumn("task", task_id).repartitionById(
            num_partitions, "task"
        )
        outgoing = partitioned.groupBy("task", *_GROUP_KEYS).applyInPandas(
            solve_block, schema
        )
        outgoing, max_change = state.keep_with(outgoing, F.max("change"))
        is_solution = F.col("kind") == "solution"
        if (max_change or 0.0) <= _TOLERANCE:
            entries = F.inline(F.arrays_zip("rows", "columns", "values"))
            values = outgoing.where(is_solution).select(
                entries.alias("node", "system", "value")
            )
            return Solution(values, iteration)
        messages = static_messages.unionByName(
            outgoing.where(~is_solution).drop("change")
        )
    raise RuntimeError(f"the values have not settled after {_MAX_ITERATIONS} sweeps")


def _build_static_messages(
    edges: DataFrame, constants: DataFrame, height: int, width: int, num_batches: int
) -> DataFrame:
    """Build the ``links`` and ``constants`` messages, which are reused in every iteration."""

    def bucketize(col_name: str, size: int) -> Column:
        return F.floor(F.col(col_name) / size).cast("int")

    def pack_messages(
        entries: DataFrame, key_cols: list[str], kind: str, *cols: str
    ) -> DataFrame:
        grouped = entries.groupBy(key_cols).agg(
            F.collect_list(F.struct(*cols)).alias("cells")
        )
        arrays = [F.col("cells")[name] for name in cols]
        messages = grouped.select(*key_cols, F.lit(kind), *arrays, F.lit(b""))
        return messages.toDF(*key_cols, "kind", "rows", "columns", "values", "doubles")

    block_ids = F.array_distinct(
        F.array(bucketize("node", height), bucketize("source", height))
    )
    block_edges = edges.withColumn("block", F.explode(block_ids))
    block_rhs = constants.withColumns(
        {"block": bucketize("node", height), "batch": bucketize("system", width)}
    )
    return (
        pack_messages(block_edges, ["block"], "links", "node", "source", "weight")
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1))))
        .unionByName(
            pack_messages(
                block_rhs, list(_GROUP_KEYS), "constants", "node", "system", "value"
            )
        )
    )


def _make_block_solver(
    num_blocks: int, height: int, width: int
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function that runs one iteration for a block and batch.

    It is a closure so that executors do not need to import this package.
    """

    def solve_local(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
        # (I + A)(I + A^2)(I + A^4)... has no subtraction, so a zero stays exactly zero.
        while matrix.max() > 1e-20:
            values = values + matrix @ values
            matrix = matrix @ matrix
        return values

    def compute_mixing_weights(gram: np.ndarray) -> np.ndarray:
        """Return weights for each system that sum to 1 and minimize the combined residual norm."""
        norms = np.sqrt(np.einsum("sii->si", gram)) + 1e-150
        normalized = gram / norms[:, :, None] / norms[:, None, :]
        scales = norms.min(axis=1, keepdims=True) / norms
        regularized = normalized + 1e-13 * np.eye(gram.shape[1])
        weights = np.linalg.solve(regularized, scales[:, :, None])[:, :, 0] * scales
        return weights / weights.sum(axis=1, keepdims=True)

    def apply_anderson_step(
        solution: np.ndarray, history: np.ndarray, products: np.ndarray
    ) -> tuple:
        """Return the next iterate, recent residuals, remaining history and relative change."""
        # Each history entry has an iterate, the local solution computed from it, and the residual
        # that produced it.
        depth = products.shape[1]
        arrays, previous_gram = np.split(history, [(3 * depth - 1) * solution.size])
        residuals, iterates, solutions = np.append(arrays, solution).reshape(
            3, depth, height, width
        )
        gram = np.zeros((width, depth, depth))
        gram[:, :-1, :-1] = previous_gram.reshape(width, depth - 1, depth - 1)
        gram[:, -1] = gram[:, :, -1] = products
        mixed_input, iterate = np.einsum(
            "si,kins->kns", compute_mixing_weights(gram), [iterates, solutions]
        )
        change = np.abs(solution - iterates[-1]).max(axis=0) / (
            np.abs(solution).max(axis=0) + 1e-300
        )
        recent = slice(1 - _ITERATION_HISTORY_SIZE, None)
        other_history = (
            iterates[recent],
            iterate,
            solutions[recent],
            gram[:, recent, recent],
        )
        return (
            iterate,
            np.concatenate([residuals[recent], [iterate - mixed_input]]),
            other_history,
            change.max(),
        )

    def solve_block(key: tuple, incoming: pd.DataFrame) -> pd.DataFrame:
        _, block, batch = key
        empty_indices = np.empty(0, np.int64)
        targets = empty_indices
        sources = empty_indices
        weights = np.empty(0)
        rhs = np.zeros((height, width))
        history = None
        partial_products = {}
        for kind, rows, columns, values, payload in incoming[
            list(_MESSAGE_FIELDS)[2:-1]
        ].to_numpy():
            if kind == "links":
                targets, sources, weights = rows, columns, values
            elif kind == "constants":
                np.add.at(rhs, (rows % height, columns % width), values)
            elif kind == "inflow":
                rhs[rows % height] += np.frombuffer(payload).reshape(-1, width)
            elif kind == "products":
                partial_products[rows[0]] = np.frombuffer(payload).reshape(width, -1)
            else:
                history = np.frombuffer(payload)

        is_local = (targets // height == block) & (sources // height == block)
        local_matrix = np.zeros((height, height))
        np.add.at(
            local_matrix,
            (targets[is_local] % height, sources[is_local] % height),
            weights[is_local],
        )
        solution = solve_local(local_matrix, rhs)
        if not partial_products:
            iterate, residuals, other_history, change = (
                solution,
                solution[None],
                [solution],
                1.0,
            )
        elif history is None:
            return pd.DataFrame()  # The block has neither edges nor constants.
        else:
            # All blocks must sum the partial products in the same order to get identical weights.
            products = sum(
                partial_products[sender] for sender in sorted(partial_products)
            )
            iterate, residuals, other_history, change = apply_anderson_step(
                solution, history, products
            )

        def build_message(
            recipient: int, kind: str, rows: np.ndarray, *arrays: np.ndarray
        ) -> tuple:
            payload = b"".join(array.tobytes() for array in arrays)
            return (
                recipient,
                batch,
                kind,
                rows,
                empty_indices,
                np.empty(0),
                payload,
                change,
            )

        local_products = np.einsum("ins,ns->si", residuals, residuals[-1])
        outgoing = [
            build_message(peer, "products", np.int64([block]), local_products)
            for peer in range(num_blocks)
        ]
        outgoing.append(
            build_message(block, "memory", empty_indices, residuals, *other_history)
        )
        for peer in set((targets // height).tolist()) - {block}:
            is_outbound = targets // height == peer
            rows, row_indices = np.unique(targets[is_outbound], return_inverse=True)
            coupling = np.zeros((len(rows), height))
            np.add.at(
                coupling,
                (row_indices, sources[is_outbound] % height),
                weights[is_outbound],
            )
            outgoing.append(build_message(peer, "inflow", rows, coupling @ iterate))
        if change <= _TOLERANCE:
            rows, columns = np.nonzero(solution > 0)
            entries = (
                rows + block * height,
                columns + batch * width,
                solution[rows, columns],
            )
            outgoing.append((block, batch, "solution", *entries, b"", change))
        return pd.DataFrame(outgoing, columns=list(_MESSAGE_FIELDS))

    return solve_block
