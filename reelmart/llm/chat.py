"""Format conversations as text segments with a loss mask, using a declarative chat template.

Each input row is a turn with `conv_id`, `turn`, `role` and `text`; other columns are ignored. Null
roles and texts are treated as empty strings, and rows with a null `conv_id` form one conversation.
Turns are sorted by turn number (nulls last), then role and text. Duplicate rows are kept as
separate turns. Conversations with an invalid role sequence are still formatted, and are flagged so
that the caller can decide how to handle them.

Text is never truncated, and empty input produces empty output.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from reelmart.operators.ordered import Groups, max_before, sum_before
from reelmart.operators.rows import make_struct

ESCAPE = "\\"


@dataclass(frozen=True)
class RoleStateMachine:
    """State machine for valid role transitions. The state is the previous role, initially null."""

    opening: Collection[str] = ("system", "user")
    following: Mapping[str, Collection[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    accepting: Collection[str] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        is_allowed = when(state.isNull(), role.isin(*self.opening))
        for previous_role, next_roles in self.following.items():
            is_allowed = is_allowed.when(state == previous_role, role.isin(*next_roles))
        return is_allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `text_start`, text, `turn_end` and `separator`.

    The three markers and the `reserved` strings are control strings. To keep them from appearing
    in roles and texts, escaping doubles each backslash and inserts a backslash after the first
    character of each control string.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: Collection[str] = ("<|endoftext|>",)
    trained_roles: Collection[str] = ("assistant",)
    train_on_turn_end: bool = False
    roles: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.text_start, self.turn_end):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so it could not be found again"
                )

    @property
    def controls(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(text, "|".join([re.escape(ESCAPE), *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, body and footer segments as structs of `text` and `loss`."""
        is_trained_role = role.isin(*self.trained_roles)
        header = concat(lit(self.turn_start), self.escape(role), lit(self.text_start))
        footer = lit(self.turn_end + self.separator)
        return array(
            make_struct(text=header, loss=lit(False)),
            make_struct(text=self.escape(text), loss=is_trained_role),
            make_struct(
                text=footer, loss=is_trained_role & lit(self.train_on_turn_end)
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into each turn's original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.turn_start) + 1)), text_start_pattern, 2
            )
            return make_struct(
                role=self.unescape(parts[0]), text=self.unescape(parts[1])
            )

        text_start_pattern = re.escape(self.text_start)
        turns = split(formatted, re.escape(self.turn_end + self.separator))
        return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)

    def trained_text(self, segments: Column) -> Column:
        """Unescape and concatenate the segments that contribute to the loss, with no separator."""
        loss_segments = F.filter(segments, lambda segment: segment.loss)
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment.text)), ""
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row per turn: `conv_id`, zero-based `position`, `role`, `allowed` and `segments`.

    `allowed` marks a valid role transition. Conversations can be any size, since large ones are
    split into ranges and scanned by multiple tasks.
    """
    return _format_partitioned_turns(turns, template).drop("conversation")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return `conv_id`, `formatted`, `segments`, `first_bad_turn` and `valid` per conversation.

    A conversation is valid if every role transition is allowed and it ends in an accepting state.
    Each conversation must fit in a single row; `format_turns` has no such limit.
    """
    sorted_turns = sort_array(collect_list(struct("position", "role", "segments")))
    conversations = (
        _format_partitioned_turns(turns, template)
        .groupBy("conversation", "conv_id")
        .agg(
            sorted_turns.alias("turns"),
            F.min(when(~col("allowed"), col("position"))).alias("first_bad_turn"),
        )
    )
    segments = flatten("turns.segments")
    has_valid_last_role = element_at("turns", -1).role.isin(*template.roles.accepting)
    return conversations.select(
        "conv_id",
        array_join(segments.text, "").alias("formatted"),
        segments.alias("segments"),
        "first_bad_turn",
        (isnull("first_bad_turn") & has_valid_last_role).alias("valid"),
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and training targets.

    `turns_sha256` hashes each turn's role and text, both followed by a line feed, so it can be
    compared with the same checksum computed over the input rows.
    """
    parsed = conversations.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "trained": template.trained_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )


def _format_partitioned_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the output of `format_turns` plus its partition key, `conversation`."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    keyed_turns = turns.select(
        "conv_id",
        to_json(struct("conv_id")).alias("conversation"),
        make_struct(last=isnull("turn"), turn=col("turn"), role=role).alias("place"),
        text.alias("text"),
    )
    indexed_turns = Groups.measure(keyed_turns, "conversation").scan(
        keyed_turns,
        ["place", "text"],
        position=sum_before(lit(1)),
        previous=max_before(col("place")),
    )
    return indexed_turns.select(
        "conversation",
        "conv_id",
        "position",
        "place.role",
        template.roles.allows(col("previous.role"), col("place.role")).alias("allowed"),
        template.segments(col("place.role"), col("text")).alias("segments"),
    )
