"""Format conversations as round-trip validated training text, using only built-in functions.

Text that contains a template marker could close its turn and inject another. To prevent this, every
rendered conversation is parsed and compared with its source. On a mismatch, the offending turns are
escaped at the next level until the round trip succeeds. All other turns are left unchanged.

The grammar is::

    conversation = begin turn*
    turn         = opening content closing                  the marker pair identifies the role
                 | opening name separator content closing   for a role without dedicated markers
    content      = anything but a marker, where &#60; encodes the reserved code point 60
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.conversations import PART_BYTES, collect_turns, split_by_size
from hourcast.llm.documents import let

# Escape levels: no escaping, the first character of each marker, every reserved character.
_VERBATIM, _MARKERS, _RESERVED = _STEPS = range(3)


class RoleMarkers(NamedTuple):
    """Opening and closing markers for a `role`. A role of None matches all other roles."""

    role: str | None
    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit turns. At most one frame may have an empty opening. The last frame
    is the fallback for any role and writes the role name followed by `separator`.
    """

    begin: str
    frames: tuple[RoleMarkers, ...]
    separator: str = "\n"

    def __post_init__(self) -> None:
        *named, fallback = self.frames
        if (
            fallback.role is not None
            or not fallback.opening
            or any(f.role is None for f in named)
        ):
            raise ValueError(
                "the last frame, and only it, must serve any role and have an opening"
            )
        openings = {frame.opening for frame in self.frames}
        if len(openings) < len(self.frames) or not all(
            frame.closing for frame in self.frames
        ):
            raise ValueError("every frame needs a closing, and an opening of its own")
        if len(self.separator) != 1:
            raise ValueError("the separator must be one character")
        delimiters = [*self.markers, self.separator]
        if any(inner in outer for inner, outer in permutations(delimiters, 2)):
            raise ValueError("no marker may contain another, or the separator")
        if any(delimiter[0] in "&#;0123456789" for delimiter in delimiters):
            raise ValueError(
                "no marker may begin with a character that escapes are written in"
            )

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker for frame in self.frames for marker in (frame.opening, frame.closing)
        )
        return sorted({self.begin, *role_markers} - {""})

    @property
    def reserved(self) -> list[str]:
        """The escapable characters, in the order in which they must be replaced."""
        return ["&", *sorted({marker[0] for marker in self.markers})]


INSTRUCTION = ChatTemplate(
    "<s>",
    (
        RoleMarkers("system", "<<SYS>>", "<</SYS>>"),
        RoleMarkers("user", "[INST]", "[/INST]"),
        RoleMarkers("assistant", "", "</s>"),
        RoleMarkers(None, "[TURN]", "[/TURN]"),
    ),
)
CHATML = ChatTemplate("", (RoleMarkers(None, "<|im_start|>", "<|im_end|>"),))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION,
    loss_roles: tuple[str, ...] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation, or each part of a long one, as independently parseable text.

    Returns `conv_id`, `part`, `is_whole`, `formatted`, `n_escaped` (number of escaped turns) and
    `loss_spans`: the `start` and `stop` code point offsets of the text of each turn whose role is
    in `loss_roles`. Roles may appear in any order. Null or empty roles and texts parse back as
    empty strings, and empty input returns no rows. See `conversations` for how ties and duplicates
    are handled.
    """
    part_dfs = (
        collect_turns(split)
        for split in split_by_size(turns, part_bytes)
        if split is not None
    )
    source = F.transform("turns", lambda turn: turn.dropFields("turn"))
    unescaped = F.transform(
        "turns", lambda turn: _render_turn(turn, template, _VERBATIM)
    )
    df = (
        reduce(DataFrame.union, part_dfs)
        .withColumn("turns", source)
        .withColumn("pieces", unescaped)
    )
    df = df.withColumn("is_identical", F.lit(False))
    for level in _STEPS:
        if level != _VERBATIM:
            valid_pieces = F.when(F.col("is_identical"), F.col("pieces"))
            df = df.withColumn(
                "pieces", valid_pieces.otherwise(_escalate_escaping(template, level))
            )
        text = F.concat(
            F.lit(template.begin), F.array_join(F.transform("pieces", _spelled), "")
        )
        round_trips = parse_conversation(F.col("formatted"), template).eqNullSafe(
            F.col("turns")
        )
        df = df.withColumn("formatted", text)
        df = df.withColumn("is_identical", F.col("is_identical") | round_trips)
    error = F.raise_error(
        F.format_string("conversation %s does not read back", "conv_id")
    )
    return df.select(
        *("conv_id", "part", "is_whole"),
        F.when(F.col("is_identical"), F.col("formatted"))
        .otherwise(error)
        .alias("formatted"),
        F.size(F.array_remove("pieces.step", _VERBATIM))
        .cast("long")
        .alias("n_escaped"),
        _loss_spans(template, loss_roles).alias("loss_spans"),
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = INSTRUCTION
) -> Column:
    """Return the `role` and `text` of each turn, or null if the text does not match the grammar."""
    turns = _parse_turns(F.substr(formatted, F.lit(len(template.begin) + 1)), template)
    return F.when(formatted.startswith(template.begin), turns)


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = INSTRUCTION
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        return _unescape_text(
            F.substr(formatted, span.start + 1, span.stop - span.start), template
        )

    return F.transform(spans, extract_span)


def _parse_turns(text: Column, template: ChatTemplate) -> Column:
    """Parse turns in one pass without backtracking. Each must start where the previous one ends."""

    def parse_matches(matches: Column) -> Column:
        is_full_match = F.octet_length(F.array_join(matches, "")) == F.octet_length(
            text
        )
        return F.when(
            is_full_match,
            F.transform(matches, lambda piece: _parse_turn(piece, template)),
        )

    markers = "|".join(map(_escape_regex, template.markers))
    content = f"(?:[^{_escape_regex(''.join(template.reserved))}]++|(?!{markers}).)*+"
    turn = "|".join(
        _escape_regex(f.opening) + content + _escape_regex(f.closing)
        for f in template.frames
    )
    return let(
        F.regexp_extract_all(text, F.lit(rf"(?s)\G(?:{turn})"), 0), parse_matches
    )


def _parse_turn(piece: Column, template: ChatTemplate) -> Column:
    def parse_frame(frame: RoleMarkers) -> Column:
        markers_length = len(frame.opening) + len(frame.closing)
        text = F.substr(
            piece, F.lit(len(frame.opening) + 1), F.length(piece) - markers_length
        )
        role = F.lit(frame.role)
        if frame.role is None:
            separator = template.separator
            name, text = (
                F.get(F.split(text, _escape_regex(separator), 2), i) for i in range(2)
            )
            role = _unescape_text(
                _replace_literal(name, _escape_char(separator), separator), template
            )
        turn = F.struct(
            role.alias("role"), _unescape_text(text, template).alias("text")
        )
        return F.when(piece.startswith(frame.opening), turn)

    return F.coalesce(
        *map(parse_frame, sorted(template.frames, key=lambda frame: not frame.opening))
    )


def _render_turn(turn: Column, template: ChatTemplate, level: int) -> Column:
    """Render a turn as its `head`, `body` and `tail`, escaped at the given `level`."""
    (*named, fallback), separator = template.frames, template.separator
    name = _replace_literal(
        _escape_text(turn.role, template, level), separator, _escape_char(separator)
    )
    head = F.concat(F.lit(fallback.opening), name, F.lit(separator))
    tail = F.lit(fallback.closing)
    for role, opening, closing in named:
        head = F.when(turn.role == role, opening).otherwise(head)
        tail = F.when(turn.role == role, closing).otherwise(tail)
    body = _escape_text(turn.text, template, level).alias("body")
    return F.struct(
        head.alias("head"), body, tail.alias("tail"), F.lit(level).alias("step")
    )


def _spelled(piece: Column) -> Column:
    return F.concat(piece.head, piece.body, piece.tail)


def _escalate_escaping(template: ChatTemplate, level: int) -> Column:
    def escape_if_needed(turn: Column, piece: Column) -> Column:
        round_trips = _parse_turns(_spelled(piece), template).eqNullSafe(F.array(turn))
        return F.when(round_trips, piece).otherwise(_render_turn(turn, template, level))

    return F.zip_with("turns", "pieces", escape_if_needed)


def _escape_text(text: Column, template: ChatTemplate, level: int) -> Column:
    conflicts = {
        _VERBATIM: [],
        _MARKERS: template.markers,
        _RESERVED: template.reserved,
    }[level]
    for conflict in conflicts:
        text = _replace_literal(
            text, conflict, _escape_char(conflict[0]) + conflict[1:]
        )
    return text


def _unescape_text(text: Column, template: ChatTemplate) -> Column:
    for character in reversed(template.reserved):
        text = _replace_literal(text, _escape_char(character), character)
    return text


def _loss_spans(template: ChatTemplate, loss_roles: tuple[str, ...]) -> Column:
    def append_offset(offsets: Column, piece: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(_spelled(piece))
        )

    def build_spans(offsets: Column) -> Column:
        def build_span(piece: Column, i: Column) -> Column:
            start = offsets[i] + F.length(piece.head)
            bounds = F.struct(
                start.alias("start"), (start + F.length(piece.body)).alias("stop")
            )
            return F.when(F.col("turns")[i].role.isin(*loss_roles), bounds)

        return F.array_compact(F.transform("pieces", build_span))

    return F.aggregate(
        "pieces", F.array(F.lit(len(template.begin))), append_offset, build_spans
    )


def _escape_char(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escape_regex(text: str) -> str:
    """Escape `text` as a literal for a Java regex. Also valid inside a character class."""
    return "".join(
        character if character.isalnum() else "\\" + character for character in text
    )
