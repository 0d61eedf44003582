"""Grammar-free reference implementation of conversation repair, used to verify the operator."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from partlife.llm.repair_grammar import EditCosts

type Turn = tuple[int | None, str | None, str | None]

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_turn_faults(turns: list[Turn]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in (turn[1:] for turn in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    turns: list[Turn], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the cheapest edit sequence that yields a valid conversation, by uniform-cost search."""
    faults = find_turn_faults(turns)
    heap = [(0, "", ())]
    visited = set()
    while True:
        cost, edit_script, repaired_turns = heapq.heappop(heap)
        position = len(edit_script.replace("I", ""))
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if (
            not VALID_ROLE_PREFIX.fullmatch(role_sequence)
            or (position, role_sequence[-1:]) in visited
        ):
            continue
        visited.add((position, role_sequence[-1:]))
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            return cost, edit_script, repaired_turns
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            _, original_role, text = turns[position]
            edits.append((costs.delete, "D", []))
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[position])
                edits.append((penalty, "K", [(original_role or "", text)]))
                edits += [
                    (costs.rerole + penalty, "R", [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit_cost, opcode, added_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    (*repaired_turns, *added_turns),
                ),
            )


def group_ordered_turns(rows: list[tuple]) -> dict[int | None, list[Turn]]:
    turns_by_conv_id = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        turns_by_conv_id[row[0]].append(row[1:])
    return turns_by_conv_id


def build_expected_report(
    conv_id: int | None, turns: list[Turn], costs: EditCosts = EditCosts()
) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    role_pairs = pairwise((role or "?")[0] for _, role, _ in turns)
    cost, edit_script, repaired_turns = find_min_cost_repair(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(first + second not in ("su", "ua", "au") for first, second in role_pairs),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )
