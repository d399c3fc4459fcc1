"""All chat turns in these tests are synthetic and deliberately corrupted."""

import random
import re
import subprocess
import sys
import time
from itertools import batched, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from hourcast.llm import audit_trail, repair
from hourcast.llm.audit_trail import END, START, Audit, EditCosts, find_min_cost_audits
from hourcast.llm.repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tests.llm.corpus import to_multiset
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    find_min_cost_repair,
    group_sorted_turns,
    repair_summary,
    create_turns_df,
)

SIGNATURES = st.text("suaoSUAOx", max_size=40)


def reference_repair_search(signature, entry_state=START, exit_state=END):
    cost, audit = find_min_cost_audits(signature, entry_state, EditCosts())[exit_state]
    return cost, str(audit)


def turns_from_signature(signature):
    texts = (
        f"{i}" + "." * symbol.islower() if symbol != "x" else ""
        for i, symbol in enumerate(signature)
    )
    return [(0, symbol.lower(), text) for symbol, text in zip(signature, texts)]


def test_search_matches_brute_force_on_short_conversations():
    def get_valid_repairs(signature, audit):
        symbols, cost, role_sequences = list(signature), 0, [""]
        for edit in audit:
            symbol = "" if edit == "I" else symbols.pop(0)
            cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * (
                symbol.isupper() and edit != "D"
            )
            next_roles = {"D": [""], "K": symbol.lower()}.get(
                edit, "" if symbol == "x" else "ua"
            )
            role_sequences = [
                prefix + role for prefix in role_sequences for role in next_roles
            ]
        return [
            (cost, audit)
            for sequence in role_sequences
            if re.fullmatch("(s?(ua)+)?", sequence)
        ]

    audits = ["".join(edits) for n in range(7) for edits in product("DIKR", repeat=n)]
    for size in range(4):
        candidates = [
            audit for audit in audits if len(audit) - audit.count("I") == size
        ]
        for signature in map("".join, product("suaoUAx", repeat=size)):
            assert reference_repair_search(signature) == min(
                r for a in candidates for r in get_valid_repairs(signature, a)
            )


@settings(deadline=None, max_examples=300)
@given(SIGNATURES, st.sampled_from([1, 3, audit_trail.HASH_MODULUS]))
def test_search_is_exact_despite_hash_collisions(signature, modulus):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit_trail, "HASH_MODULUS", modulus)
        assert (
            reference_repair_search(signature)
            == find_min_cost_repair(turns_from_signature(signature))[:2]
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("suaoSUAOx", min_size=1, max_size=6), min_size=1, max_size=6))
def test_chained_part_searches_match_full_search(parts):
    chain = audit_trail.find_best_path_chain(
        [audit_trail.routes(part, EditCosts()) for part in parts]
    )
    costs, audits = zip(
        *(reference_repair_search(part, *path[:2]) for part, path in zip(parts, chain))
    )
    assert (sum(costs), "".join(audits)) == reference_repair_search("".join(parts))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("suaoSUAOx", min_size=1, max_size=4), min_size=1, max_size=12))
def test_chained_part_groups_match_full_search(parts):
    def merge_group_paths(group):
        paths = [audit_trail.routes(part, EditCosts()) for part in group]
        return audit_trail.merge_edit_paths(paths)

    groups = list(batched(parts, 3))
    chain = audit_trail.find_best_path_chain(list(map(merge_group_paths, groups)))
    audits = (
        reference_repair_search("".join(group), *path[:2])[1]
        for group, path in zip(groups, chain)
    )
    assert (
        sum(path.cost for path in chain),
        "".join(audits),
    ) == reference_repair_search("".join(parts))


def test_audits_sort_lexicographically():
    rng, audits = random.Random(1), [Audit()]
    for _ in range(500):
        audits.append(Audit(rng.choice(audits[-6:]), rng.choice("DIKR")))
    assert list(map(str, sorted(audits))) == sorted(map(str, audits))


def test_ties_at_every_row_do_not_make_the_search_quadratic():
    start_time = time.process_time()
    assert reference_repair_search("u" * 20_000) == (30_000, "KR" * 10_000)
    assert time.process_time() - start_time < 10


def test_search_runs_on_worker_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['hourcast'] = None; pickle.load(sys.stdin.buffer)()"
    pickled_task = cloudpickle.dumps(
        lambda: find_min_cost_audits("uua", START, EditCosts())
    )
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled_task, check=True
    )


def generate_corrupted_turns():
    rng = random.Random(2)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    texts = ["", " ", "Yes.", "Why? ", "and then", *(f"Point {i}!" for i in range(30))]
    sizes = [*(rng.randrange(1, 9) for _ in range(80)), 150]
    turn_keys = [
        (i, rng.randrange(size + 2))
        for i, size in enumerate(sizes)
        for _ in range(size)
    ]
    return [
        (*key, rng.choice(roles), rng.choice(texts)) for key in turn_keys
    ] + EDGE_CASE_TURNS


@pytest.mark.parametrize("part_bytes", [1 << 20, 500])
def test_repairs_match_brute_force_with_and_without_splitting(spark, part_bytes):
    rows = generate_corrupted_turns()
    parts_df = repair_conversations(
        create_turns_df(spark, rows), part_bytes=part_bytes
    ).checkpoint()
    assert parts_df.filter("NOT is_whole").isEmpty() == (part_bytes > 500)
    conversations = group_sorted_turns(rows).items()
    assert to_multiset(build_repair_report(parts_df), "*") == to_multiset(
        (i, *repair_summary(t)) for i, t in conversations
    )
    assert to_multiset(get_repaired_turns(parts_df), "*") == to_multiset(
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations
        for turn_index, turn in enumerate(find_min_cost_repair(turns)[2])
    )


def test_large_conversation_parts_merge_with_bounded_fan_in(spark, monkeypatch):
    def stash_spy(df, label):
        materialized_df = original_stash(df, label)
        if "members" in materialized_df.columns:
            max_group_sizes.append(
                materialized_df.selectExpr("max(size(members))").first()[0]
            )
        return materialized_df

    original_stash = repair.stash
    max_group_sizes = []
    rows = generate_corrupted_turns()
    monkeypatch.setattr(repair, "stash", stash_spy)
    monkeypatch.setattr(repair, "PARTS_PER_STRETCH", 8)
    report_df = build_repair_report(
        repair_conversations(create_turns_df(spark, rows), part_bytes=500)
    )
    assert len(max_group_sizes) >= 3 and max(max_group_sizes) == 8
    assert to_multiset(report_df, "*") == to_multiset(
        (i, *repair_summary(t)) for i, t in group_sorted_turns(rows).items()
    )


def test_custom_edit_costs_change_the_repair(spark):
    turns_df = create_turns_df(
        spark, [(1, -(2**63), "user", "One."), (1, 2**63 - 1, "user", "Two.")]
    )
    (row,) = build_repair_report(
        repair_conversations(turns_df, EditCosts(rerole=9, insert=1))
    ).collect()
    assert (row.cost, row.audit, row.gaps) == (2, "KIKI", None)


def test_empty_input(spark):
    parts_df = repair_conversations(create_turns_df(spark, []))
    assert (
        build_repair_report(parts_df).collect()
        == get_repaired_turns(parts_df).collect()
        == []
    )
