"""Partition-local implementation of the ordered search in `search.find_first_roots`.

A search never returns to a strongly connected component (SCC) after leaving it for a node that is
not a dead end. Each SCC is therefore solved independently, and only from its entry nodes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from partlife.operators.graph.search_in_cycles import (
    Choices,
    StepBudget,
    find_first_terminals,
)

SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "degree": pa.int64(),
        "root": pa.string(),
        "on_any_path": pa.bool_(),
        "work_left": pa.int64(),
    }
)


class _SearchOutcome(NamedTuple):
    """Result of a search. If unfinished, `work_left` is the estimated step count (0 if unknown)."""

    root: str | None = None
    on_any_path: bool = False
    work_left: int | None = None


_NO_ROOT = _SearchOutcome(on_any_path=True)
_CROSSES_PARTITION = _SearchOutcome(work_left=0)


def search_partition(
    batches: Iterable[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    """Search one partition and yield batches with one `SEARCH_RESULT_SCHEMA` row per start node.

    Input rows are (share, node, degree, parent, root, is_start), sorted by share and choice order.
    Each share has a budget of `steps` for the searches that contraction cannot eliminate.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, share_rows in groupby(rows, itemgetter(0)):
        local_choices, degrees, starts = defaultdict(list), {}, {}
        for _, node, degree, parent, root, is_start in share_rows:
            local_choices[node].append(
                parent if root is None else _SearchOutcome(root, True)
            )
            degrees[node] = degree
            if is_start:
                starts[node] = degree
        choices = {
            node: [choice for choice in options if choice is not None]
            for node, options in local_choices.items()
            if len(options) == degrees[node]
        }
        outcomes = _compute_outcomes(choices, set(starts), StepBudget(steps))
        result_rows = [
            (*start, *outcomes.get(start[0], _CROSSES_PARTITION))
            for start in starts.items()
        ]
        if result_rows:
            yield pa.record_batch(list(zip(*result_rows)), SEARCH_RESULT_SCHEMA)


def _compute_outcomes(
    choices: Choices, required_nodes: set[str], budget: StepBudget
) -> dict[str, _SearchOutcome]:
    outcomes, sccs_with_exits = {}, []
    for scc in _iter_sccs_reverse_topological(choices):
        scc_choices = {
            node: [choice for choice in choices[node] if choice not in outcomes]
            for node in scc
        }
        if any(
            choice not in scc_choices
            for options in scc_choices.values()
            for choice in options
        ):
            sccs_with_exits.append(scc_choices)
        else:
            outcomes |= dict.fromkeys(scc, _NO_ROOT)

    exits = []
    for scc_choices in reversed(sccs_with_exits):
        starts = [node for node in scc_choices if node in required_nodes]
        if len(scc_choices) == 1:
            terminals = {
                node: next(choice for choice in scc_choices[node] if choice != node)
                for node in starts
            }
        else:
            terminals = find_first_terminals(scc_choices, starts, budget)
        required_nodes.update(terminals.values())
        exits += [
            (node, terminal, len(scc_choices) == 1)
            for node, terminal in terminals.items()
        ]

    for node, terminal, is_singleton in reversed(exits):
        if isinstance(terminal, str):
            terminal = outcomes.get(terminal, _CROSSES_PARTITION)
        elif isinstance(terminal, int):
            terminal = _SearchOutcome(work_left=terminal)
        outcomes[node] = (
            terminal if is_singleton else terminal._replace(on_any_path=False)
        )
    return outcomes


def _iter_sccs_reverse_topological(choices: Choices) -> Iterator[list[str]]:
    """Yield the strongly connected components in reverse topological order (Gabow's algorithm)."""
    node_stack = []
    positions = {}
    boundaries = []
    assigned = set()
    path = [(None, iter(choices))]
    while path:
        node, options = path[-1]
        for parent in options:
            if parent in choices and parent not in positions:
                positions[parent] = len(node_stack)
                boundaries.append(len(node_stack))
                node_stack.append(parent)
                path.append((parent, iter(choices[parent])))
                break
            if parent in positions and parent not in assigned:
                while boundaries[-1] > positions[parent]:
                    boundaries.pop()
        else:
            path.pop()
            if path and boundaries[-1] == positions[node]:
                scc = node_stack[boundaries[-1] :]
                del node_stack[boundaries.pop() :]
                assigned.update(scc)
                yield scc
