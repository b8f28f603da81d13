"""Format conversations for training using only built-in Spark functions.

A `ChatTemplate` defines a finite-state machine over roles, the turn delimiters, and the roles
included in the loss. Turns are grouped into *parts* of consecutive turn numbers, so no task has to
hold a whole conversation. The machine runs over each part from every possible state, and the
resulting state maps, a few integers per part, are composed in order.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from tallyspan.joins import join_salted
from tallyspan.llm.tasks import sanitize_text

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}
OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, the percent-encoded role, `role_end`, text and `turn_end`.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control string (`turn_start`, `turn_end` and `reserved`). The initial state is the first key of
    `transitions`. A role with no transition leads to the absorbing state `out_of_order`.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    accepting: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        for control in self.control_strings:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
        markers = (self.turn_start, self.turn_end)
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a turn marker may not recur in one"
            )
        if any(
            re.fullmatch(r"[\w.*%+-]*", char)
            for char in (self.role_end[:1], self.turn_end[0])
        ):
            raise ValueError(
                "what ends a role or turn must not begin like part of a role"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Strings that must not appear unescaped in a turn's text."""
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        escaped = replace(text, lit("\\"), lit("\\\\"))
        return regexp_replace(escaped, f"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, text and end marker as structs of `text` and `loss`."""
        header = concat(
            lit(self.turn_start), url_encode(turn["role"]), lit(self.role_end)
        )
        is_loss_role = turn["role"].isin(*self.loss_roles)
        parts = (
            (header, lit(False)),
            (self.escape(turn["text"]), is_loss_role),
            (lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)),
        )
        return array(
            *(struct(text.alias("text"), flag.alias("loss")) for text, flag in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into turns, each a struct of `role` and `text`."""

        def parse(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.turn_start) + 1))
            role = substring_index(body, self.role_end, 1)
            text = substr(body, length(role) + len(self.role_end) + 1)
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) into one row per `conv_id` and `part`.

    `segments` holds the texts with their loss flags, and `formatted` is their concatenation. Sort
    by `part` to reassemble a conversation. `final_state` and `is_valid` describe the whole
    conversation, which is formatted even if its turns are out of order.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. All rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    cleaned_turns = turns.select(
        "conv_id",
        turn_number.alias("number"),
        coalesce(make_valid_utf8("role"), lit("")).alias("role"),
        sanitize_text(),
    ).withColumn("part", call_function("div", col("number"), lit(turns_per_part)))

    def group_turns_by_part(*columns: str) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct("number", *columns)))
        return cleaned_turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    final_states = _run_state_machine(group_turns_by_part("role"), template)
    parts = join_salted(
        group_turns_by_part("role", "text"), final_states, ["conv_id"], "part"
    )
    return (
        parts.withColumn("segments", flatten(transform("turns", template.segments)))
        .withColumn("formatted", array_join("segments.text", ""))
        .select("conv_id", "part", "segments", "formatted", "final_state", "is_valid")
    )


def _run_state_machine(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute `final_state` and `is_valid` for each conversation."""
    transitions = template.transitions
    target_states = (
        target for edges in transitions.values() for target in edges.values()
    )
    states = [*dict.fromkeys([*transitions, *target_states, OUT_OF_ORDER])]

    def build_transition_map(state: str) -> Column:
        edges = transitions.get(state, {}).items()
        entries = (
            lit(item) for role, target in edges for item in (role, states.index(target))
        )
        return create_map(*entries).cast("map<string, int>")

    table = array(*map(build_transition_map, states))
    error_state = lit(states.index(OUT_OF_ORDER))

    def run_part(start: Column) -> Column:
        return aggregate(
            "turns.role",
            start,
            lambda state, role: coalesce(table[state][role], error_state),
        )

    state_map = transform(lit(list(range(len(states)))), run_part).alias("state_map")
    state_maps = sort_array(collect_list(struct("part", state_map)))["state_map"]
    final_state = lit(states)[
        aggregate(state_maps, lit(0), lambda state, mapping: mapping[state])
    ]
    final_states = parts.groupBy("conv_id").agg(final_state.alias("final_state"))
    return final_states.withColumn(
        "is_valid", col("final_state").isin(*template.accepting)
    )
