"""Ordered depth-first search from many start nodes within one strongly connected component.

Searching from every start would take quadratic time, so the component is first contracted in ways
that preserve the results. If searches are still long, the starts are split in half and solved
recursively, since contraction removes most of what only the other half needs. Nested cycles
therefore take roughly O(n log n) time.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field

# Ordered adjacency lists. A choice that is not a node of the component is a terminal.
type Choices = dict[str, list[Hashable]]

_SMALL_SIZE_THRESHOLD = 16
_MIN_STEP_BUDGET = 1000


@dataclass
class StepBudget:
    """Mutable count of the remaining search steps."""

    steps: float


def find_first_terminals(
    choices: Choices, starts: list[str], budget: StepBudget
) -> dict[str, Hashable]:
    """Return the first terminal found from each start node. Every node must reach a terminal.

    Only searches that contraction cannot eliminate consume `budget`. A start that is unresolved
    when the budget runs out maps to an integer instead: the estimated number of steps it needs.
    """
    representatives, prev_size = {start: start for start in starts}, float("inf")
    while (size := sum(map(len, choices.values()))) < 0.9 * prev_size:
        choices, representatives = _merge_cycles(choices, representatives)
        choices, prev_size = (
            _inline_choices(choices, dict.fromkeys(representatives.values())),
            size,
        )
    exits = {
        choice for options in choices.values() for choice in options
    } - choices.keys()
    contracted_starts = [
        node for node in dict.fromkeys(representatives.values()) if node in choices
    ]
    if len(exits) == 1:
        terminals = dict.fromkeys(contracted_starts, *exits)
    else:
        terminals = _search_each(
            choices, contracted_starts, StepBudget(2 * size + _MIN_STEP_BUDGET)
        )

    unresolved = [
        node for node in contracted_starts if isinstance(terminals[node], int)
    ]
    if len(unresolved) > _SMALL_SIZE_THRESHOLD and size <= _SMALL_SIZE_THRESHOLD * len(
        contracted_starts
    ):
        for half in (
            unresolved[: len(unresolved) // 2],
            unresolved[len(unresolved) // 2 :],
        ):
            terminals |= find_first_terminals(choices, half, budget)
    elif unresolved:
        results = _search_each(
            choices,
            unresolved,
            (
                budget
                if len(unresolved) > _SMALL_SIZE_THRESHOLD
                else StepBudget(float("inf"))
            ),
        )
        terminals |= {
            node: terminal for node, terminal in results.items() if terminal != 0
        }
    return {start: terminals.get(node, node) for start, node in representatives.items()}


def _merge_cycles(choices: Choices, representatives: dict) -> tuple[Choices, dict]:
    """Merge each node into its first choice if no search would follow any of its other choices.

    A search that enters a first-choice cycle traverses all of it, so other choices within the cycle
    are redundant. If only one member has exits, the cycle collapses into that node, which may now
    lie on a larger cycle. Traversal continues from there, so one pass handles any nesting depth.
    """
    untried, merged_into, finalized = (
        {node: options[::-1] for node, options in choices.items()},
        {},
        set(),
    )

    def find_representative(choice: Hashable) -> Hashable:
        while choice in merged_into:
            merged_into[choice] = merged_into.get(
                merged_into[choice], merged_into[choice]
            )
            choice = merged_into[choice]
        return choice

    for node in choices:
        node, path = find_representative(node), {}
        while node in choices and node not in finalized:
            if node not in path:
                path[node] = untried[node][-1]
                node = find_representative(path[node])
                continue
            cycle = {}
            while node not in cycle:
                cycle.update([path.popitem()])
            for member in cycle:
                while (
                    untried[member]
                    and find_representative(untried[member][-1]) in cycle
                ):
                    untried[member].pop()
            merged_into |= {
                member: first_choice
                for member, first_choice in cycle.items()
                if not untried[member]
            }
            node, *other_forks = (member for member in cycle if untried[member])
            for fork in (node, *other_forks) if other_forks else ():
                untried[fork].append(cycle[fork])
                finalized.add(fork)
        for node, first_choice in reversed(path.items()):
            if (
                len(untried[node]) == 1
                or find_representative(first_choice) not in choices
            ):
                merged_into[node] = first_choice
        finalized.update(path)
    contracted_choices = {
        node: [
            choice
            for choice in dict.fromkeys(map(find_representative, options[::-1]))
            if choice != node
        ]
        for node, options in untried.items()
        if node not in merged_into
    }
    return contracted_choices, {
        start: find_representative(node) for start, node in representatives.items()
    }


def _inline_choices(choices: Choices, starts: dict) -> Choices:
    """Prune nodes unreachable from `starts` and inline non-start nodes with an in-degree of 1."""
    in_degrees = Counter(choice for options in choices.values() for choice in options)
    inlined_choices, stack = {}, list(starts)
    while stack:
        node = stack.pop()
        if node in choices and node not in inlined_choices:
            options, untried = {}, choices[node][::-1]
            while untried:
                choice = untried.pop()
                if choice not in choices:
                    options[choice], untried = None, []
                elif in_degrees[choice] == 1 and choice not in starts:
                    untried += choices[choice][::-1]
                elif choice != node:
                    options[choice] = None
            inlined_choices[node] = list(options)
            stack += options
    return inlined_choices


@dataclass(eq=False)
class _Supernode:
    """A first-choice cycle, or a single node outside one. The entry node determines exit order."""

    exits: list[Hashable] = field(default_factory=list)
    first_exit: dict[str, int] = field(default_factory=dict)

    def entered_at(self, node: str) -> Iterator[Hashable]:
        offset = self.first_exit.get(node, 0)
        exit_count = len(self.exits)
        return map(self.exits.__getitem__, range(offset - exit_count, offset))


def _build_supernodes(choices: Choices) -> dict[str, _Supernode]:
    supernodes = {}
    for node in choices:
        path = {}
        while node in choices and node not in supernodes and node not in path:
            path[node] = len(path)
            node = choices[node][0]
        cycle, members = _Supernode(), list(path)[path.get(node, len(path)) :]
        supernodes |= dict.fromkeys(members, cycle)
        for member in reversed(members):
            cycle.exits += [
                choice
                for choice in choices[member]
                if supernodes.get(choice) is not cycle
            ]
            cycle.first_exit[member] = len(cycle.exits)
        supernodes |= {
            singleton: _Supernode(choices[singleton])
            for singleton in path
            if singleton not in supernodes
        }
    return supernodes


def _search_each(
    choices: Choices, starts: list[str], budget: StepBudget
) -> dict[str, Hashable]:
    """Search from each start node within `budget`, returning its terminal or a step estimate.

    A node reuses the terminal of its first choice, unless that search visited the node.
    """
    supernodes = _build_supernodes(choices)
    children = defaultdict(list)
    stack = []
    traced = set()
    for node in starts:
        while node not in traced:
            traced.add(node)
            if supernodes.get(choices[node][0], supernodes[node]) is supernodes[node]:
                stack.append((node, None, ()))
            else:
                children[choices[node][0]].append(node)
                node = choices[node][0]

    terminals = {}
    start_nodes = set(starts)
    steps_used = 0
    while stack and steps_used < budget.steps:
        node, terminal, visited = stack.pop()
        if terminal is None or supernodes[node] in visited:
            terminal, visited = None, ()
            if node in start_nodes or len(children[node]) > 1:
                terminal, visited, steps = _search(node, supernodes)
                steps_used += steps
        if node in start_nodes:
            terminals[node] = terminal
        stack += [(child, terminal, visited) for child in children[node]]
    budget.steps -= steps_used
    return dict.fromkeys(starts, steps_used // max(len(terminals), 1)) | terminals


def _search(
    start: str, supernodes: dict[str, _Supernode]
) -> tuple[Hashable, set[_Supernode], int]:
    visited = {supernodes[start]}
    stack = [supernodes[start].entered_at(start)]
    steps = 0
    while True:
        for choice in stack[-1]:
            steps += 1
            if (supernode := supernodes.get(choice)) is None:
                return choice, visited, steps
            if supernode not in visited:
                visited.add(supernode)
                stack.append(supernode.entered_at(choice))
                break
        else:
            stack.pop()
