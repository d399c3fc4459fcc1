"""Mixing sources to target weights by a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled by a seeded hash, laid end to end, repeated until the source's
target is reached, and cut into blocks of equally many words. The mix is a row of slots for blocks.
A slot's van der Corput point, mapped through the cumulative weights, names its source, and the
n-th slot of a source takes its n-th block. Every beginning of the mix is thus itself well mixed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.distributed import (
    join_salted,
    stash,
    materialize_lookup,
    with_offsets,
)
from hourcast.llm.documents import (
    DOCUMENT_KEY,
    null_safe_key,
    join_results_by_key,
    select_keyed_text,
    word_count,
)
from hourcast.session import get_task_count

# Points are matched to sources cell by cell, which turns a range join into an equi-join.
_POINTS_PER_CELL = 64

# About 50 MB of text in each stretch of the finished mix.
_WORDS_PER_TASK = 8 << 20


@dataclass(frozen=True)
class MixSettings:
    """The mix holds `share` times the corpus's words, and no document over `max_epochs` times."""

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


class MixPlan(NamedTuple):
    """`documents` has a row per input row, with its `size`, its source's `source_size` and
    `target`, the words `taken` from it, and its `copies`: where each begins and its `n_words`.
    `pieces` says which `n_words` from `first_word` of a document go into which `slot`, and at which
    `place` in it. Slots give the order, and their numbers have gaps.
    """

    documents: DataFrame
    pieces: DataFrame


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Each row's key, `source` and `size` in words: all that mixing needs to know of the texts."""
    sized = select_keyed_text(docs, "source").withColumn(
        "size", word_count(F.col("text"))
    )
    return stash(sized.drop("text"), "sizes")


def cyclic_weights(sized: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """`source` and `weight`, dealing `cycle` over the sources by code point, with null last."""
    sources = sized.select("source", null_safe_key("source").alias("stream")).distinct()
    ranked = with_offsets(sources, [], ["stream"], F.lit(1), "rank")
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), F.expr(f"int(rank % {len(cycle)})")
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sized: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the mix of `measure`d documents by a table of `source` and `weight`.

    What a source cannot supply within `max_epochs` is shared among the others by weight. Each
    source then gives exactly its target, rounded to whole words. Null is a source like any other,
    and one without a positive weight gives nothing. Each of several repeated rows counts on its
    own, and nothing is taken from a text without words. The result does not depend on partitioning.
    """
    rows = sized.withColumns(
        {
            "stream": null_safe_key("source"),
            "draw": F.xxhash64(F.lit(settings.seed), *DOCUMENT_KEY),
        }
    )
    targets = stash(_compute_source_targets(rows, weights, settings), "targets")
    in_line = with_offsets(
        rows, ["stream"], ["draw", *DOCUMENT_KEY], F.col("size"), "offset"
    )
    laid_out = join_salted(
        stash(in_line, "offsets"), targets, "stream", ["draw"], "inner"
    )
    laid_out = stash(laid_out, "laid-out")
    slots = schedule_blocks(
        targets.select("stream", _block_count(settings).alias("quota"))
    )
    pieces = stash(
        _pieces(laid_out, settings).join(slots, ["stream", "block"]), "pieces"
    )

    row = ["stream", "offset", "size"]
    copy = F.expr(
        "IF(first_word = 0, struct(slot, place, copy_words AS n_words), NULL)"
    )
    taken = pieces.groupBy(*row).agg(
        F.sum("n_words").alias("taken"),
        F.sort_array(F.collect_list(copy)).alias("copies"),
    )
    documents = laid_out.join(taken, row, "left").selectExpr(
        *(*DOCUMENT_KEY, "source", "size", "source_size", "target"),
        "nvl(taken, 0) AS taken",
        "nvl(copies, array()) AS copies",
    )
    return MixPlan(
        documents,
        pieces.select(
            "slot", "place", *DOCUMENT_KEY, "source", "first_word", "n_words"
        ),
    )


def schedule_blocks(quotas: DataFrame) -> DataFrame:
    """Interleave the blocks of each `stream` with a `quota` of them: `slot`, `stream`, `block`.

    The first 2^k van der Corput points, times 2^k, are each integer below 2^k once. Giving every
    stream a stretch of `quota` integers therefore meets the quotas exactly.
    """
    wanted = quotas.filter("quota > 0")
    total = wanted.agg(F.sum("quota")).first()[0] or 0
    bits = max(total - 1, 1).bit_length()
    cells = f"sequence(low div {_POINTS_PER_CELL}, (low + quota - 1) div {_POINTS_PER_CELL})"
    stretches = with_offsets(wanted, [], ["stream"], F.col("quota"), "low")
    points = quotas.sparkSession.range(1 << bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
    )
    slots = (
        points.withColumn("cell", F.expr(f"point div {_POINTS_PER_CELL}"))
        .join(
            stretches.withColumn("cell", F.explode(F.expr(cells))).hint("merge"), "cell"
        )
        .filter("point >= low AND point < low + quota")
        .select("slot", "stream")
    )
    return with_offsets(stash(slots, "slots"), ["stream"], ["slot"], F.lit(1), "block")


def repeat_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The rows of `docs` in the order of the schedule, each as often as the mix takes it.

    Partitions are consecutive stretches of the mix, and so are the files that they are written to.
    Texts stay whole: each stands where it begins, and where a source's target ends inside a
    document, at least half of it decides.
    """
    alike = Window.partitionBy(*DOCUMENT_KEY, "source")
    planned = mix.documents.filter("size > 0").select(
        *(*DOCUMENT_KEY, "source"),
        F.count("*").over(alike).alias("rows"),
        F.row_number().over(alike.orderBy("copies")).alias("turn"),
        F.expr("filter(copies, copy -> 2 * copy.n_words >= size) AS copies"),
    )
    planned = stash(planned, "planned")
    whole = select_keyed_text(docs, "source", F.struct("*").alias("row")).drop("text")
    placed = join_results_by_key(
        whole, materialize_lookup(planned.filter("turn = 1"), "copies"), "source"
    )
    # Repeated rows take their places in turn. Only they need numbering, and so a shuffle.
    turn = F.row_number().over(alike.orderBy(F.xxhash64(F.to_json("row"))))
    repeated = placed.filter("rows > 1").withColumn("turn", turn)
    repeated = join_results_by_key(
        repeated, planned.filter("rows > 1"), "source", "turn"
    )
    copies = (
        placed.filter("rows = 1")
        .unionByName(repeated)
        .select("row", F.inline("copies"))
    )

    last_slot, n_words = mix.pieces.selectExpr(
        "nvl(max(slot), 0)", "nvl(sum(n_words), 0)"
    ).first()
    tasks = max(get_task_count(docs.sparkSession), n_words // _WORDS_PER_TASK)
    stretch = F.expr(f"int(slot div {last_slot // tasks + 1})")
    ordered = copies.repartitionById(tasks, stretch).sortWithinPartitions(
        "slot", "place"
    )
    return ordered.select("row.*")


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Raise a common level of words per unit of weight until no more sources hit their cap."""
    sizes = rows.groupBy("stream").agg(F.sum("size").alias("source_size"))
    streams = weights.groupBy(null_safe_key("source").alias("stream"))
    given = streams.agg(F.max("weight").alias("weight"))
    weight = F.expr("double(greatest(weight, 0))")
    cap = F.col("source_size") * settings.max_epochs
    sources = stash(sizes.join(given, "stream", "left"), "sources")
    level = 0.0
    while True:
        is_capped = cap < level * weight
        to_share = F.sum("source_size") * settings.share - F.sum(
            cap * is_capped.cast("int")
        )
        sharing = F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)")))
        raised = sources.agg(F.try_divide(to_share, sharing)).first()[0]
        if raised is None or raised <= level:
            break
        level = raised
    target = F.least(cap.cast("double"), level * weight)
    budget = F.round(target).cast("long")
    return sources.select(
        "stream", "source_size", target.alias("target"), budget.alias("budget")
    )


def _block_count(settings: MixSettings) -> Column:
    return F.expr(f"(budget + {settings.block_words - 1}) div {settings.block_words}")


def _pieces(laid_out: DataFrame, settings: MixSettings) -> DataFrame:
    """Where each pass over each document meets the blocks of its source."""
    width = settings.block_words
    return (
        laid_out.withColumn("epoch", F.explode(F.lit(list(range(settings.max_epochs)))))
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .withColumn("stop", F.expr("least(start + size, budget)"))
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {width}, (stop - 1) div {width})) AS block",
        )
        .withColumn("cut", F.expr(f"greatest(start, block * {width})"))
        .selectExpr(
            *("stream", "block", "offset", "size", "source", *DOCUMENT_KEY),
            f"cut - block * {width} AS place",
            "cut - start AS first_word",
            "stop - start AS copy_words",
            f"least(stop, (block + 1) * {width}) - cut AS n_words",
        )
    )
