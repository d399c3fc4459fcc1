"""Repair conversations whose turns are missing, duplicated, truncated or have the wrong role.

Spark classifies each row's fault and applies the edits. The search in `audit_trail` sees only one
character per row. The parts of a long conversation are searched in parallel from every possible
entry state, and only their costs are combined to select the best path. Costs are merged by tree
reduction, `PARTS_PER_STRETCH` at a time, so no task sees a whole conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm import audit_trail
from hourcast.llm.audit_trail import END, MUST_DELETE, START, EditCosts, EditPath
from hourcast.llm.batches import arrow_schema, configure_batch_size
from hourcast.llm.conversations import (
    PART_BYTES,
    concat_parts,
    collect_turns,
    aggregate_by_conversation,
    split_by_size,
)
from hourcast.llm.distributed import join_salted, stash, with_offsets
from hourcast.llm.documents import WHITE_SPACE

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

PARTS_PER_STRETCH = 1024

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SENTENCE_ENDS = (".", "!", "?")

_EDITS_SCHEMA = (
    "struct<cost: long, audit: string, picks: array<struct<row: int, role: string>>>"
)
_ROUTES_SCHEMA = "array<struct<entry: int, exit: int, cost: long, rank: int>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Edit each conversation at minimum cost into an optional system turn followed by
    user/assistant pairs, or into an empty conversation. Roles are matched by their first letter.

    A row gets the first matching fault: `blank` if it has no words, `duplicate` if an earlier row
    has the same role and text, or `truncated` if it does not end in `.`, `!` or `?`. Blank and
    duplicate rows must be deleted. Inserted turns have empty text. Cost ties are broken by the
    alphabetically first audit trail.

    Returns one row per conversation, or per part of a long one: `conv_id`, `part`, `is_whole`, the
    row count for each fault, `gaps` (skipped turn numbers), `illegal` (invalid role transitions),
    `cost`, `audit` and the `repaired` turns. Null text counts as blank, a null role is always
    invalid, and empty input returns no rows. See `conversations` for how ties and duplicate rows
    are handled.
    """
    short_rows, long_rows = split_by_size(turns, part_bytes)
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    parts = _diagnose_turns(
        short_rows, F.row_number().over(dedup_window) > 1
    ).withColumns(
        {
            "entry": F.lit(START),
            "exit": F.lit(END),
            "before": F.get(_turn_outline(), -1),
        }
    )
    if long_rows is not None:
        parts = parts.unionByName(_chain_parts(long_rows, costs))
    parts = parts.withColumn("edits", _find_min_cost_edits(costs))
    return parts.select(
        *("conv_id", "part", "is_whole"),
        *_fault_counts(),
        "edits.cost",
        "edits.audit",
        F.transform("edits.picks", _build_repaired_turn).alias("repaired"),
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return each conversation's `COUNT_COLUMNS`, `audit` and `repaired_sha256`, the digest of one
    `role:text` line per repaired turn. `gaps` is null if it overflows a long.
    """

    def summarize_whole(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "conv_id", *COUNT_COLUMNS, "audit", "sha2(text, 256) AS repaired_sha256"
        )

    def summarize_split(rows: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
        totals = rows.groupBy("conv_id").agg(*sums, concat_parts("audit"))
        return totals.join(
            _compute_digests(rows), F.expr("conv_id <=> digest_of")
        ).drop("digest_of")

    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text))
    report = aggregate_by_conversation(
        parts.withColumn("text", F.array_join(lines, "\n")),
        summarize_whole,
        summarize_split,
    )
    return report.withColumn("gaps", F.col("gaps").try_cast("long"))


def get_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return the repaired turns as `conv_id`, `turn` (consecutive from 0), `role` and `text`."""

    def add_part_offsets(rows: DataFrame) -> DataFrame:
        rows = rows.selectExpr(
            "conv_id", "repaired", "struct(conv_id) AS whole", "part AS place"
        )
        indexed = with_offsets(rows, ["whole"], ["place"], F.size("repaired"), "first")
        return indexed.select("conv_id", "repaired", "first")

    def add_zero_offset(rows: DataFrame) -> DataFrame:
        return rows.selectExpr("conv_id", "repaired", "0L AS first")

    exploded = aggregate_by_conversation(
        parts, add_zero_offset, add_part_offsets
    ).select("*", F.posexplode("repaired"))
    return exploded.selectExpr("conv_id", "first + pos AS turn", "col.role", "col.text")


def _diagnose_turns(rows: DataFrame, is_duplicate: Column) -> DataFrame:
    """Label each row with its `fault`, collect the turns and encode them as a `signature`."""

    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn.role, F.lit(1))
        role_code = F.when(initial.isin(*"sua"), initial).otherwise("o")
        valid_case = F.when(turn.fault.isNull(), role_code)
        return valid_case.when(turn.fault == "truncated", F.upper(role_code)).otherwise(
            MUST_DELETE
        )

    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    conditions = (
        last_char == "",
        F.col("is_duplicate"),
        ~last_char.isin(*_SENTENCE_ENDS),
    )
    fault = F.coalesce(*map(F.when, conditions, FAULTS))
    rows = rows.withColumn("is_duplicate", is_duplicate).withColumn("fault", fault)
    signature = F.array_join(F.transform("turns", encode_turn), "")
    return collect_turns(rows, "is_duplicate", "fault").withColumn(
        "signature", signature
    )


def _chain_parts(long_rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Return diagnosed parts with their preceding turn (`before`) and `entry` and `exit` states."""

    @F.arrow_udf(_ROUTES_SCHEMA)
    def find_routes(signatures: pa.Array) -> pa.Array:
        return _routes_to_arrow(
            audit_trail.routes(signature, costs) for signature in signatures.to_pylist()
        )

    rows = long_rows.withColumn(
        "content", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    )
    first_offsets = rows.groupBy("content").agg(F.min("offset").alias("first"))
    rows = join_salted(rows, first_offsets, "content", ["offset"], "inner")
    parts = stash(_diagnose_turns(rows, F.col("offset") > F.col("first")), "long-parts")

    configure_batch_size(long_rows.sparkSession)
    routes = find_routes("signature").alias("routes")
    last_turn = F.element_at(_turn_outline(), -1).alias("last")
    return _link_parts(parts, parts.select("conv_id", "part", routes, last_turn))


def _link_parts(parts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `entry`, `exit` and `before` to `parts`, using each part's `routes` and `last` turn.

    Consecutive parts are grouped. If a conversation has several groups, those are linked
    recursively first, and each group then resolves the states of its own parts.
    """

    @F.arrow_udf(_ROUTES_SCHEMA)
    def merge_routes(groups: pa.Array) -> pa.Array:
        return _routes_to_arrow(
            audit_trail.merge_edit_paths(_routes_from_arrow(group)) for group in groups
        )

    @F.arrow_udf(_ROUTES_SCHEMA)
    def select_routes(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        boundary_states = entry_states.to_pylist(), exit_states.to_pylist()
        return _routes_to_arrow(
            map(
                audit_trail.find_best_path_chain,
                map(_routes_from_arrow, groups),
                *boundary_states,
            )
        )

    def build_link(member: Column, i: Column) -> Column:
        route = F.col("chain")[i]
        return F.struct(
            F.struct("conv_id", member.part.alias("part")).alias("key"),
            *(route[state].alias(state) for state in ("entry", "exit")),
            F.coalesce(F.get("members", i - 1).last, "before").alias("before"),
        )

    members = F.sort_array(F.collect_list(F.struct("part", "routes", "last"))).alias(
        "members"
    )
    group_id = F.expr(f"part div {PARTS_PER_STRETCH}").alias("stretch")
    groups = summaries.groupBy("conv_id", group_id).agg(members)
    groups = stash(groups.withColumnRenamed("stretch", "part"), "stretches")
    if groups.filter("part > 0").isEmpty():
        boundary_cols = {
            "entry": F.lit(START),
            "exit": F.lit(END),
            "before": F.lit(None),
        }
        groups = groups.withColumns(boundary_cols)
    else:
        summary_cols = {
            "routes": merge_routes("members.routes"),
            "last": F.element_at("members", -1).last,
        }
        groups = _link_parts(groups, groups.withColumns(summary_cols))
    chained = groups.withColumn(
        "chain", select_routes("members.routes", "entry", "exit")
    )
    links = stash(
        chained.select(F.inline(F.transform("members", build_link))), "part-links"
    )
    return (
        parts.withColumn("key", F.struct("conv_id", "part"))
        .join(links, "key")
        .drop("key")
    )


def _routes_from_arrow(stretch: pa.ListScalar) -> list[list[EditPath]]:
    return [[EditPath(**route) for route in part] for part in stretch.as_py()]


def _routes_to_arrow(route_lists: Iterable[list[EditPath]]) -> pa.Array:
    field_types = pa.int32(), pa.int32(), pa.int64(), pa.int32()
    return pa.array(
        list(route_lists), pa.list_(pa.struct(zip(EditPath._fields, field_types)))
    )


def _find_min_cost_edits(costs: EditCosts) -> Column:
    (field,) = arrow_schema(f"edits {_EDITS_SCHEMA}")

    @F.arrow_udf(_EDITS_SCHEMA)
    def find_edits(
        signatures: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        @cache
        def find_best_repair(
            signature: str, entry_state: int, exit_state: int
        ) -> tuple:
            cost, trail = audit_trail.find_min_cost_audits(
                signature, entry_state, costs
            )[exit_state]
            return (
                cost,
                str(trail),
                audit_trail.replay_audit(signature, entry_state, str(trail)),
            )

        columns = (
            column.to_pylist() for column in (signatures, entry_states, exit_states)
        )
        return pa.array(list(map(find_best_repair, *columns)), field.type)

    return find_edits("signature", "entry", "exit")


def _build_repaired_turn(pick: Column) -> Column:
    turn = F.get("turns", pick.row)
    role = F.coalesce(pick.role, turn.role)
    text = F.coalesce(turn.text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _turn_outline() -> Column:
    """Return the `number` and role `initial` of each turn."""
    return F.expr("""transform(turns, turn -> struct(
        CAST(turn.turn AS decimal(20)) AS number, left(turn.role, 1) AS initial))""")


def _fault_counts() -> list[Column]:
    def count_skipped(previous: Column, current: Column) -> Column:
        return F.greatest(current.number - previous.number - 1, F.lit(0))

    def is_invalid_transition(previous: Column, current: Column) -> Column:
        return ~F.concat(previous.initial, current.initial).isin(
            *_VALID_ROLE_TRANSITIONS
        )

    def count_matches(values: Column, target: str | bool) -> Column:
        return F.size(F.filter(values, lambda value: value == target)).cast("long")

    adjacent_turns = (
        F.array_prepend(_turn_outline(), F.col("before")),
        _turn_outline(),
    )
    gap_type = "decimal(20)"
    gap_sizes = F.zip_with(*adjacent_turns, count_skipped)
    return [
        F.aggregate(
            gap_sizes, F.lit(0).cast(gap_type), lambda acc, x: (acc + x).cast(gap_type)
        ).alias("gaps"),
        *(count_matches(F.col("turns.fault"), fault).alias(fault) for fault in FAULTS),
        count_matches(F.zip_with(*adjacent_turns, is_invalid_transition), True).alias(
            "illegal"
        ),
    ]


def _compute_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its parts in order, since SHA-256 is sequential."""

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            digest = hashlib.sha256()
            for i, text in enumerate(filter(None, map(itemgetter("text"), group))):
                digest.update((f"\n{text}" if i else text).encode())
            yield pa.record_batch([[conv_id], [digest.hexdigest()]], schema=schema)

    configure_batch_size(parts.sparkSession)
    schema = arrow_schema(ddl := "digest_of long, repaired_sha256 string")
    texts = parts.select("conv_id", "part", "text").repartition("conv_id")
    return texts.sortWithinPartitions("conv_id", "part").mapInArrow(hash_partition, ddl)
