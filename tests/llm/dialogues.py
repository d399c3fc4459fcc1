"""Small synthetic conversations and brute-force implementations of the conversation operators."""

import hashlib
import math
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.corpus import generate_text, with_conflicting_columns

EDGE_CASE_TURNS = [
    (901, None, None, None),
    (901, 0, "", ""),
    (901, 0, "user", " \t\n"),
    (901, 5, "assistant", "Twice."),
    (901, 5, "assistant", "Twice."),
    (901, 5, "user", "A tie"),
    (902, -(2**62), "user", generate_text("long", 30_000) + "?"),
    (902, 2**61, "agent", "İstanbul 🙂 é\x00 日本語! "),
    (None, 1, "assistant", "No id."),
    (None, 0, "tool\nwith <s> in it", "None either.\n"),
]

# Column names the conversation operators use internally.
_CONFLICTING_TURN_COLUMNS = (
    "turns pieces fault signature is_whole size long_id conversation formatted".split()
)


def create_turns_df(spark, rows, partitions=3):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df, partitions).selectExpr(
        "*", *(f"1 AS {name}" for name in _CONFLICTING_TURN_COLUMNS)
    )


def group_sorted_turns(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda t: (t[0] is not None, t))
        for conv_id, turns in turns_by_id.items()
    }


def reference_faults(turns):
    faults = []
    for i, (_, role, text) in enumerate(turns):
        if not (last_char := re.findall(r"[^\x20\x09-\x0D]", text)[-1:]):
            faults.append("blank")
        elif (role, text) in [earlier_turn[1:] for earlier_turn in turns[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if last_char[0] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired turns of the minimum-cost repair.

    Tries every edit by memoized recursion over suffixes, comparing full audit strings on ties.
    """
    faults = reference_faults(turns)

    @cache
    def repair_suffix(i, prev_role, n_inserted):
        edits = [(3, "I", role, "") for role in ("user", "assistant") if n_inserted < 3]
        candidates = [(0, "", ())] if i == len(turns) and prev_role in ("", "a") else []
        if i < len(turns):
            (_, original_role, text), penalty = turns[i], 3 * (faults[i] == "truncated")
            cost, audit, suffix = repair_suffix(i + 1, prev_role, 0)
            candidates.append((4 + cost, "D" + audit, suffix))
            if faults[i] not in ("blank", "duplicate"):
                edits += [
                    (3 + penalty, "R", role, text) for role in ("user", "assistant")
                ]
                edits += [(penalty, "K", original_role, text)] if original_role else []
        for edit_cost, edit_code, role, text in edits:
            if prev_role + role[0] in ("s", "u", "su", "ua", "au"):
                next_state = (
                    (i, role[0], n_inserted + 1)
                    if edit_code == "I"
                    else (i + 1, role[0], 0)
                )
                cost, audit, suffix = repair_suffix(*next_state)
                candidates.append(
                    (edit_cost + cost, edit_code + audit, ((role, text), *suffix))
                )
        return min(candidates, default=(math.inf, "", ()))

    return repair_suffix(0, "", 0)


def repair_summary(turns):
    """Return a conversation's fault counts, repair cost, audit string and post-repair digest."""
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults = reference_faults(turns)
    role_transitions = [
        first[1][:1] + second[1][:1] for first, second in pairwise(turns)
    ]
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in role_transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
