"""The two Python kernels that run on executors, each over the Arrow batches of one bounded partition."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list. Integral decimals become arbitrary-precision integers."""
    values = column.to_numpy(zero_copy_only=False).tolist()
    return list(map(int, values)) if pa.types.is_decimal(column.type) else values


class _BalanceDelta:
    """Balance change in this sweep: ``settled`` for resolved requests, ``low`` and ``high`` bounds for the rest."""

    __slots__ = ("settled", "low", "high")

    def __init__(self) -> None:
        self.settled = self.low = self.high = 0


def _evaluate_request(
    debits: list[tuple[int, _BalanceDelta, int, int]],
    best_case: int,
    min_debit_outcomes: Sequence[int],
) -> tuple[int, int]:
    """Return a request's worst-case and best-case outcomes, and update its balance bounds in place to cover both."""
    at_risk_checks = []
    for check, delta, amount, balance in debits:
        if balance + delta.low < amount:
            at_risk_checks.append(check)
            if balance + delta.high < amount:
                best_case = check
                break
    worst_case = at_risk_checks[0] if at_risk_checks else best_case

    for check, delta, amount, balance in debits:
        if worst_case >= min_debit_outcomes[check]:
            delta.low -= amount
            delta.high -= amount
        elif best_case >= min_debit_outcomes[check]:
            # A debit never overdraws. If only this check can fail, the balance was either debited or insufficient.
            delta.low = max(delta.low - amount, min(delta.low, -balance))
            if at_risk_checks == [check]:
                delta.high = max(delta.high - amount, amount - 1 - balance)
    return worst_case, best_case


def sweep_slice(
    batches: Batches,
    limit_checks: Sequence[int],
    min_debit_outcomes: Sequence[int],
    columns: Sequence[str],
) -> Batches:
    """Process one slice of requests and postings in order, and yield each request's outcome, or null if unresolved."""
    accepted = len(min_debit_outcomes)
    deltas = defaultdict(_BalanceDelta)
    outcome_bounds = {}
    for batch in batches:
        requests = batch.filter(pc.invert(batch["is_posting"]))
        postings = batch.select(["id", "pot", "settled", "low", "high"]).filter(
            batch["is_posting"]
        )
        request_iter = enumerate(
            zip(
                _to_python_values(requests["id"]),
                _to_python_values(requests["at_best"]),
            )
        )
        posting_iter = zip(*map(_to_python_values, postings.columns))
        check_inputs = [
            (
                i,
                *(
                    _to_python_values(requests[f"{prefix}{i}"])
                    for prefix in ("pot", "need", "level")
                ),
            )
            for i in limit_checks
        ]
        outcomes = []

        for is_posting in _to_python_values(batch["is_posting"]):
            if is_posting:
                request_id, balance_key, settled, low, high = next(posting_iter)
                # A pending credit is resolved if its originating request was just resolved in this slice.
                worst_case, best_case = outcome_bounds.pop(request_id, (0, accepted))
                delta = deltas[balance_key]
                delta.settled += settled
                delta.low += high if worst_case == accepted else low
                delta.high += high if best_case == accepted else low
                continue
            row_idx, (request_id, initial_best_case) = next(request_iter)
            debits = []
            for check, balance_keys, amounts, balances in check_inputs:
                if balance_keys[row_idx] is not None:
                    delta = deltas[balance_keys[row_idx]]
                    balances[row_idx] += delta.settled
                    debits.append((check, delta, amounts[row_idx], balances[row_idx]))
            worst_case, best_case = outcome_bounds[request_id] = _evaluate_request(
                debits, initial_best_case, min_debit_outcomes
            )
            outcomes.append(worst_case if worst_case == best_case else None)

        updated_cols = {
            f"level{check}": balances for check, _, _, balances in check_inputs
        } | {"outcome": outcomes}
        yield pa.record_batch(
            {
                c: (
                    pa.array(updated_cols[c], requests[c].type)
                    if c in updated_cols
                    else requests[c]
                )
                for c in columns
            }
        )


def label_components(batches: Batches) -> Batches:
    """Label each node in the edges ``(a, b)`` with the smallest node in its connected component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})
