"""Format conversations as training text with a loss mask, using only Spark SQL.

A `Template` defines the markers, the roles included in the loss, and a finite-state machine over
roles that validates turn order.

Very long conversations are split into parts and formatted by separate tasks. Each task runs the
state machine over its part from every possible start state, and those few results are composed to
validate the whole conversation.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.columns import or_empty, drop_first
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows
from tidewaiter.sinks.scratch import checkpoint

START_STATE = "start"
# Within a text, a backslash is escaped as `\0;` and the n-th control string as `\n;`.
ESCAPE = "\\"
ESCAPE_CHARACTERS = ESCAPE + "0123456789;"

# Transition table: state -> {allowed role: next state}.
ALTERNATING_TRANSITIONS = {
    START_STATE: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class Template:
    """Chat template: `opening`, then `turn_start` role `text_start` text `turn_end` for each turn.

    These markers and the `reserved` strings are control strings, which are escaped wherever they
    appear in a role or text. The loss mask covers the text of the `learned_roles`, and also their
    end-of-turn marker if `learn_turn_end` is set.
    """

    opening: str = "<s>"
    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        """Reject control strings that escaping or concatenation could produce by accident."""
        if len({"", self.turn_start, self.text_start, self.turn_end}) < 4:
            raise ValueError("the three markers of a turn must differ and not be empty")
        for control in self.controls:
            if ESCAPE in control or {control[0], control[-1]} & set(ESCAPE_CHARACTERS):
                raise ValueError(f"{control!r} could be confused with an escape")
        for left, right in product(self.controls, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(f"{left!r} overlaps {right!r}")

    @property
    def controls(self) -> list[str]:
        markers = [self.opening, self.turn_start, self.text_start, self.turn_end]
        return [
            control for control in dict.fromkeys([*markers, *self.reserved]) if control
        ]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._codes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._codes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns, as structs of `role` and `text`."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.text_start, 1)
            remainder = F.substring_index(body, self.text_start, -1)
            text = F.substring_index(remainder, self.turn_end, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            drop_first(F.split(formatted, rf"\Q{self.turn_start}\E"), 1), parse_turn
        )

    def segments(self, turns: Column, include_opening: Column) -> Column:
        """Format turns as structs of `text` and `loss`, optionally prepending the opening marker."""

        def build_segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        def format_turn(turn: Column) -> Column:
            in_loss = turn["role"].isin(*self.learned_roles)
            header = [
                F.lit(self.turn_start),
                self.escape(turn["role"]),
                F.lit(self.text_start),
            ]
            return F.array(
                build_segment(F.concat(*header), F.lit(False)),
                build_segment(self.escape(turn["text"]), in_loss),
                build_segment(
                    F.lit(self.turn_end), in_loss & F.lit(self.learn_turn_end)
                ),
            )

        opening = F.array_repeat(
            build_segment(F.lit(self.opening), F.lit(False)),
            include_opening.cast("int"),
        )
        return F.concat(opening, F.flatten(F.transform(turns, format_turn)))

    def run(self, roles: Column, start_state: str = START_STATE) -> Column:
        """Return the state machine's last `state` (null if a turn is rejected) and `accepted` count."""

        def build_transition_map(state: str) -> Column:
            transitions = self.transitions[state]
            return F.create_map(
                *(
                    F.lit(name)
                    for transition in transitions.items()
                    for name in transition
                )
            )

        transition_table = F.create_map(
            *(
                item
                for state in self.transitions
                for item in (F.lit(state), build_transition_map(state))
            )
        )

        def step(acc: Column, role: Column) -> Column:
            state = transition_table[acc["state"]][role]
            return _progress_struct(
                state, acc["accepted"] + state.isNotNull().cast("int")
            )

        return F.aggregate(roles, _initial_progress(start_state), step)

    def run_from_each_state(self, roles: Column) -> Column:
        """Run the state machine over a sequence of turns once for each possible start state."""
        return F.array(*(self.run(roles, state) for state in self.transitions))

    def chain(self, part_outcomes: Column) -> Column:
        """Compose the `run_from_each_state` results of consecutive parts into one `run` result."""

        def step(acc: Column, outcomes: Column) -> Column:
            outcome = F.map_from_arrays(F.lit(list(self.transitions)), outcomes)[
                acc["state"]
            ]
            accepted = acc["accepted"] + F.coalesce(outcome["accepted"], F.lit(0))
            return _progress_struct(outcome["state"], accepted)

        return F.aggregate(part_outcomes, _initial_progress(START_STATE), step)

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (raw, f"{ESCAPE}{n};") for n, raw in enumerate([ESCAPE, *self.controls])
        ]


def _progress_struct(state: Column, accepted: Column) -> Column:
    return F.struct(state.alias("state"), accepted.alias("accepted"))


def _initial_progress(state: str) -> Column:
    return _progress_struct(F.lit(state), F.lit(0)).cast(
        "struct<state:string,accepted:long>"
    )


def format_conversations(
    turns_df: DataFrame, template: Template = Template(), *, part_turns: int = 10_000
) -> DataFrame:
    """Build a training example per conversation from `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`; the zero-based `part`; the formatted `text`; its `segments` with their loss
    flags; `valid`, whether the state machine accepts every turn; `first_bad_turn`, the zero-based
    index of the first rejected turn; and `complete`, whether it ends in a final state. Invalid
    conversations are formatted too. Conversations with more than `part_turns` turns span multiple
    rows, whose texts concatenate to the full example. Each of those rows carries the validation
    result for the whole conversation.

    Turns are ordered by number with nulls last, breaking ties by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null id form one conversation.
    Text is never truncated. Empty input produces no rows. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    hashed_df = turns_df.select(
        "conv_id", F.xxhash64("conv_id").alias("id_hash"), turn.alias("turn")
    )
    hot_keys = HotKeys.find(hashed_df, ["id_hash"], part_turns)
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    roles = F.col("turns.role")

    def aggregate_whole(short_convs_df: DataFrame) -> DataFrame:
        grouped_df = short_convs_df.groupBy("conv_id").agg(sorted_turns)
        return grouped_df.withColumns(
            {"part": F.lit(0).cast("long"), "outcome": template.run(roles)}
        )

    def aggregate_in_parts(long_convs_df: DataFrame) -> DataFrame:
        # Wrap the id in a struct to make the join key null-safe.
        keyed_df = long_convs_df.select(F.struct("conv_id").alias("key"), "turn")
        row_number_window = Windows(["key"], ["turn"], {"n": windows.row_number()})
        parts_df = checkpoint(
            row_number_window.apply_sliced(keyed_df, hot_keys.slices)
            .withColumn("part", F.expr(f"(n - 1) div {part_turns:d}"))
            .groupBy("key", "part")
            .agg(sorted_turns)
        )
        part_outcomes = _collect_in_part_order(template.run_from_each_state(roles))
        outcomes_df = parts_df.groupBy("key").agg(
            template.chain(part_outcomes).alias("outcome")
        )
        return lookup(parts_df, outcomes_df, ["key"]).select(
            "key.conv_id", "turns", "part", "outcome"
        )

    state = F.col("outcome.state")
    return (
        hot_keys.route(hashed_df, aggregate_whole, aggregate_in_parts)
        .withColumn("segments", template.segments(F.col("turns"), F.col("part") == 0))
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            state.isNotNull().alias("valid"),
            F.when(state.isNull(), F.col("outcome.accepted")).alias("first_bad_turn"),
            (state.isNotNull() & state.isin(*template.final_states)).alias("complete"),
        )
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Compute digests of the turns and of the text in the loss, using only the formatted output.

    They match the digests of the original rows if and only if formatting was lossless. Parts are
    parsed before the shuffle, but digests cannot be merged, so one task hashes each conversation.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.unescape(F.array_join(loss_texts, "")),
        }
    )

    def compute_digest(text: Column) -> Column:
        return F.sha2(F.array_join(_collect_in_part_order(text), ""), 256)

    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        compute_digest(F.col("learned")).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        *(F.bool_and(col_name).alias(col_name) for col_name in ("valid", "complete")),
    )


def _collect_in_part_order(value: Column) -> Column:
    """Aggregate a value from each part of a conversation into an array ordered by `part`."""
    return F.sort_array(F.collect_list(F.struct("part", value.alias("value"))))["value"]
