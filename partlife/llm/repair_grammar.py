"""A weighted grammar of conversation repairs in Chomsky normal form, and its CYK chart.

A terminal represents one turn: `s`, `u`, `a` or `o` (other) for its role, in uppercase if its text
is truncated, or `-` if it must be deleted. A nonterminal describes a span of turns after repair:
either empty or a valid role sequence, named by its first and last initials. A chart cell holds the
minimum (cost, edit script) for each nonterminal, where the script has one letter per edit: Delete,
Insert, Keep or Rerole.

Given two equal-cost scripts for the same span, neither is a prefix of the other, since the
remainder could only be insertions. Concatenating the minimal scripts of two halves therefore gives
the minimal script of the full span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product

type Cell = dict[str, tuple[int, str]]

ROLE_INITIALS = ("s", "u", "a")
OTHER_ROLE = "o"
FORCED_DELETE = "-"
VALID_ROLE_PAIRS = ("su", "ua", "au")
ACCEPTING_SYMBOLS = ("", "ua", "sa")

_NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
_BINARY_RULES = tuple(
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in product(_NONTERMINALS, repeat=2)
    if not (left and right) or left[1] + right[0] in VALID_ROLE_PAIRS
)
_MAX_CELLS = 2**15


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, and the penalty for retaining a truncated turn. Keep has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(f"Edits must cost something: {self}")


class ParseChart:
    """CYK chart that caches cells by their span's terminals for reuse across conversations."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._insertions = dict.fromkeys(("uu", "aa"), (costs.insert, "I"))
        self._cells: dict[str, Cell] = {}

    def parse(self, terminals: str) -> Cell:
        """Return the cell for `terminals`, evaluating every split of every span bottom-up."""
        if terminals not in self._cells:
            if len(self._cells) > _MAX_CELLS:
                self._cells.clear()
            for length in range(1, len(terminals) + 1):
                for start in range(len(terminals) - length + 1):
                    span = terminals[start : start + length]
                    if span not in self._cells:
                        self._cells[span] = self._closed_under_insertion(
                            self._derived(span)
                        )
        return self._cells[terminals]

    def _derived(self, span: str) -> Cell:
        cell = self._leaf(span) if len(span) == 1 else {}
        for split in range(1, len(span)):
            _combine_cells(self._cells[span[:split]], self._cells[span[split:]], cell)
        return cell

    def _leaf(self, terminal: str) -> Cell:
        cell = {"": (self._costs.delete, "D")}
        if terminal != FORCED_DELETE:
            penalty = self._costs.truncated * terminal.isupper()
            cell |= dict.fromkeys(("uu", "aa"), (self._costs.rerole + penalty, "R"))
            if terminal.lower() != OTHER_ROLE:
                cell[terminal.lower() * 2] = (penalty, "K")
        return cell

    def _closed_under_insertion(self, cell: Cell) -> Cell:
        """Apply the insertion rules, which consume no input, until reaching a fixed point."""
        previous = {}
        while cell != previous:
            previous = dict(cell)
            _combine_cells(self._insertions, previous, cell)
            _combine_cells(previous, self._insertions, cell)
        return cell


def merge_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into one by pairwise reduction.

    The rules are associative, so any single split of a span gives the same cell as all splits.
    """
    while len(cells) > 1:
        cells = [
            _combine_cells(*pair, {}) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0]


def _combine_cells(left: Cell, right: Cell, cell: Cell) -> Cell:
    for head, left_symbol, right_symbol in _BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            repair = (
                left[left_symbol][0] + right[right_symbol][0],
                left[left_symbol][1] + right[right_symbol][1],
            )
            if head not in cell or repair < cell[head]:
                cell[head] = repair
    return cell
