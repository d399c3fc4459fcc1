"""Dynamic programming search for the minimum-cost edits that make a sequence of roles alternate.

An *audit* is an edit script of Keep, Rerole, Delete and Insert operations. The search keeps one
audit per state of the automaton for `(s?(ua)+)?`. Audits are never copied: each is a node that
appends one edit to a shared prefix. Cost ties are broken lexicographically in logarithmic time, by
finding the longest common prefix with rolling hashes and binary lifting.

A *signature* encodes each row as one character: its role's initial (`s`, `u` or `a`), or `o` for
any other role, in upper case if the text is truncated. `x` marks a row that must be deleted.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
MUST_DELETE = "x"

# Transition table: the role expected in each state, and the next state after that role.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

_HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keep is free; `truncated` is a penalty for each truncated row not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "inserting must cost something, and no cost may be negative"
            )


class Audit:
    """An immutable edit script. `ancestors[k]` is the prefix without the last 2^k edits."""

    __slots__ = ("ancestors", "edit", "hash", "length")

    def __init__(self, prefix: "Audit | None" = None, edit: str = "") -> None:
        self.edit = edit
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if prefix is not None:
            self.length = prefix.length + 1
            self.ancestors = [prefix]
            self.hash = (prefix.hash * _HASH_BASE + ord(edit)) % HASH_MODULUS
            for k in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[k].ancestors[k])

    def __str__(self) -> str:
        node, edits = self, []
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: "Audit") -> bool:
        min_len = min(self.length, other.length)
        self_edit, other_edit = _first_difference(
            self._prefix(min_len), other._prefix(min_len)
        )
        return (self_edit, self.length) < (other_edit, other.length)

    def _prefix(self, length: int) -> "Audit":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


class EditPath(NamedTuple):
    """The minimum-cost path through a sequence of rows from state `entry` to `exit`.

    `rank` orders paths with the same entry state lexicographically by audit.
    """

    entry: int
    exit: int
    cost: int
    rank: int


# A `type` statement would be pickled by name, and executors may not have this package installed.
Frontier = dict[int, tuple[int, Audit]]


def find_min_cost_audits(signature: str, entry: int, costs: EditCosts) -> Frontier:
    """Return the minimum cost and its audit for each state reachable from `entry`.

    The audit for `END` completes the conversation. Audits for other states stop at the last row and
    defer further insertions to subsequent rows.
    """
    frontier = {entry: (0, Audit())}
    for symbol in signature:
        frontier = _build_frontier(
            _iter_transitions(_with_insertions(frontier, costs), symbol, costs)
        )
    closure = _with_insertions(frontier, costs)
    return frontier | {
        END: min(closure[s] for s in (START, AFTER_ASSISTANT) if s in closure)
    }


def replay_audit(
    signature: str, entry: int, audit: str
) -> list[tuple[int | None, str | None]]:
    """Apply an audit and return the source row index and new role of each output turn.

    The index is None for inserted turns, and the role is None if unchanged.
    """
    state, row, turns = entry, 0, []
    for edit in audit:
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else row,
                    None if edit == "K" else _EXPECTED_ROLE[state],
                )
            )
            is_system = edit == "K" and signature[row] in "sS"
            state = AFTER_SYSTEM if is_system else _NEXT_STATE[state]
        row += edit != "I"
    return turns


def routes(signature: str, costs: EditCosts) -> list[EditPath]:
    """Return the minimum-cost edit path for each reachable pair of entry and exit states.

    These paths are sufficient to combine the rows with the rest of the conversation.
    """
    paths = []
    for entry in range(END):
        exits = sorted(
            find_min_cost_audits(signature, entry, costs).items(),
            key=lambda item: item[1][1],
        )
        paths += [
            EditPath(entry, state, cost, rank)
            for rank, (state, (cost, _)) in enumerate(exits)
        ]
    return paths


def find_best_path_chain(
    parts: Sequence[Sequence[EditPath]], entry: int = START, leaving: int = END
) -> list[EditPath]:
    """Select one path from each part's `routes` to form the best audit from `entry` to `leaving`.

    Return an empty list if `leaving` is unreachable.
    """
    cost_to_go, best_by_part = {leaving: 0}, []
    for paths in reversed(parts):
        candidates = [
            (p.cost + cost_to_go[p.exit], p.rank, p)
            for p in paths
            if p.exit in cost_to_go
        ]
        best = {path.entry: path for *_, path in sorted(candidates, reverse=True)}
        cost_to_go = {
            state: path.cost + cost_to_go[path.exit] for state, path in best.items()
        }
        best_by_part.append(best)
    if entry not in cost_to_go:
        return []
    state, chain = entry, []
    for best in reversed(best_by_part):
        chain.append(best[state])
        state = best[state].exit
    return chain


def merge_edit_paths(parts: Sequence[Sequence[EditPath]]) -> list[EditPath]:
    """Merge the `routes` of consecutive parts without rescanning their rows.

    Two chains with the same entry state first diverge in a part that both enter in the same state,
    so their ranks in that part determine the order of their audits.
    """
    merged = []
    for entry in range(END):
        chains = filter(
            None,
            (find_best_path_chain(parts, entry, leaving) for leaving in range(END + 1)),
        )
        for rank, chain in enumerate(
            sorted(chains, key=lambda chain: [p.rank for p in chain])
        ):
            merged.append(
                EditPath(entry, chain[-1].exit, sum(p.cost for p in chain), rank)
            )
    return merged


def _iter_transitions(
    frontier: Frontier, symbol: str, costs: EditCosts
) -> Iterator[tuple[int, int, Audit, str]]:
    role_initial = symbol.lower()
    penalty = costs.truncated * symbol.isupper()
    for state, (cost, audit) in frontier.items():
        if role_initial == _EXPECTED_ROLE[state][0]:
            yield _NEXT_STATE[state], cost + penalty, audit, "K"
        elif symbol != MUST_DELETE:
            yield _NEXT_STATE[state], cost + penalty + costs.rerole, audit, "R"
        if state == START and role_initial == "s":
            yield AFTER_SYSTEM, cost + penalty, audit, "K"
        yield state, cost + costs.delete, audit, "D"


def _with_insertions(frontier: Frontier, costs: EditCosts) -> Frontier:
    """Return the frontier extended with insertions.

    One pass in state order is enough, since a third consecutive insertion only completes a cycle.
    """
    frontier = dict(frontier)
    for state in range(END):
        if state in frontier:
            cost, audit = frontier[state]
            _update_frontier(
                frontier, _NEXT_STATE[state], cost + costs.insert, audit, "I"
            )
    return frontier


def _build_frontier(transitions: Iterable[tuple[int, int, Audit, str]]) -> Frontier:
    frontier = {}
    for transition in transitions:
        _update_frontier(frontier, *transition)
    return frontier


def _update_frontier(
    frontier: Frontier, state: int, cost: int, prefix: Audit, edit: str
) -> None:
    current = frontier.get(state)
    if current is None or cost <= current[0]:
        candidate = cost, Audit(prefix, edit)
        frontier[state] = min(current or candidate, candidate)


def _first_difference(left: Audit, right: Audit) -> tuple[str, str]:
    """Return the first differing edits of two equal-length audits, or empty strings if equal."""
    for k in reversed(range(len(left.ancestors))):
        if (
            k < len(left.ancestors)
            and left.ancestors[k].hash != right.ancestors[k].hash
        ):
            left = left.ancestors[k]
            right = right.ancestors[k]
    # Hashes can collide, so walk back to a common ancestor. Without a collision this is one step.
    edits = "", ""
    while left is not right and left.length:
        if left.edit != right.edit:
            edits = left.edit, right.edit
        left = left.ancestors[0]
        right = right.ancestors[0]
    return edits
