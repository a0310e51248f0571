"""Formats conversations as training text with a loss mask, using only native Spark expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import text_column
from marketlens.operators.ranking import with_running_totals
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table

ROLE_PLACEHOLDER = "{role}"
REJECTED = "rejected"
TURNS_PER_CHUNK = 1024

_TURN_FIELDS = ("turn", "role", "text")


@dataclass(frozen=True)
class TurnMarkers:
    """The opening and closing delimiters of a turn, and which segments contribute to the training loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the state machine that validates role order.

    Roles missing from `markers` use `other_markers`, with the role name substituted for `ROLE_PLACEHOLDER` in the
    opening. `control_strings` are escaped in texts and role names; every closing marker, and the text after the
    placeholder, must contain one. `transitions` maps a state and a role to the next state. Any undefined transition
    leads to the terminal `REJECTED` state.
    """

    beginning: str
    markers: Mapping[str, TurnMarkers]
    other_markers: TurnMarkers
    control_strings: Sequence[str]
    transitions: Mapping[str, Mapping[str, str]]
    first_state: str
    final_states: Sequence[str]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        closings = [
            markers.closing for markers in (*self.markers.values(), self.other_markers)
        ]
        for delimiter in (
            *closings,
            self.other_markers.opening.partition(ROLE_PLACEHOLDER)[2],
        ):
            if not any(control in delimiter for control in self.control_strings):
                raise ValueError(
                    f"{delimiter!r} holds no control string, so a text could imitate it"
                )

    @property
    def states(self) -> list[str]:
        targets = (
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        )
        return sorted({self.first_state, REJECTED, *self.transitions, *targets})


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    markers={
        "system": TurnMarkers("[SYS]", "[/SYS]"),
        "user": TurnMarkers("[INST]", "[/INST]"),
        "assistant": TurnMarkers("[REPLY]", "</s>", loss_on_text=True),
    },
    other_markers=TurnMarkers("[ROLE]{role}[TEXT]", "[/TEXT]"),
    control_strings=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    first_state="start",
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`, and validate the role order.

    Returns `conv_id`, `part`, `n_parts`, `segments` (structs of `text` and a `loss` flag), `formatted` (the
    concatenated segments), `valid_order` (the state machine accepted every turn) and `complete` (it ended in a final
    state). Invalid conversations are formatted too, so the caller can decide whether to drop them. Each `part` is a
    chunk of at most `turns_per_part` rows from one range of that many turn numbers. Nearly all conversations fit in
    one chunk, while an oversized one is distributed across many tasks.

    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null text or role is
    treated as an empty string, and text is never truncated. Rows with a null `conv_id` form one conversation, extra
    columns are ignored, and empty input returns no rows.
    """
    normalized_df = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        *[
            F.coalesce(text_column(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    by_chunk = _assign_chunk_keys(normalized_df, turns_per_part).groupBy("key")
    chunks_df = by_chunk.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_FIELDS))).alias("turns")
    )
    roles_df = by_chunk.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role")))["role"].alias("roles")
    )

    prefix = F.array(
        _make_segment(
            F.when(F.col("part") == 0, template.beginning).otherwise(""), False
        )
    )
    segments = F.concat(
        prefix,
        F.flatten(
            F.transform("turns", lambda turn: _build_turn_segments(turn, template))
        ),
    )
    return (
        chunks_df.join(_run_role_state_machine(roles_df, template), "key")
        .withColumn(
            "segments", F.filter(segments, lambda segment: segment["text"] != "")
        )
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            "segments",
            F.array_join("segments.text", "").alias("formatted"),
            (F.col("state") != REJECTED).alias("valid_order"),
            F.col("state").isin(*template.final_states).alias("complete"),
        )
    )


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Insert a backslash after the first character of each control string, and double existing backslashes."""
    control_pattern = "|".join(map(_escape_regex, template.control_strings))
    return F.regexp_replace(text, rf"(?s)(?={control_pattern}|\\)(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of `role` and `text` structs, one per turn."""
    before_role, _, after_role = template.other_markers.opening.partition(
        ROLE_PLACEHOLDER
    )
    other_regex = "(.*?)".join(
        map(_escape_regex, (before_role, after_role, template.other_markers.closing))
    )
    role_regexes = [
        f"{_escape_regex(markers.opening)}.*?{_escape_regex(markers.closing)}"
        for markers in template.markers.values()
    ]

    def parse_turn(turn: Column) -> Column:
        def parse_known_role(role: str, markers: TurnMarkers) -> Column:
            n_chars = F.length(turn) - len(markers.opening) - len(markers.closing)
            text = unescape(F.substring(turn, len(markers.opening) + 1, n_chars))
            return F.when(
                turn.startswith(markers.opening),
                F.struct(F.lit(role).alias("role"), text.alias("text")),
            )

        role, text = (
            unescape(F.regexp_extract(turn, f"(?s){other_regex}", group))
            for group in (1, 2)
        )
        fallback = F.struct(role.alias("role"), text.alias("text"))
        return F.coalesce(
            *[parse_known_role(*item) for item in template.markers.items()], fallback
        )

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit("(?s)" + "|".join([*role_regexes, other_regex])), 0
        ),
        parse_turn,
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments that contribute to the loss, without a separator, and unescape the result."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _assign_chunk_keys(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a chunk `key` to each row: its conversation, its turn number `range` and a `piece` index within that range.

    A range is split into several pieces only when duplicate turn numbers make it exceed the chunk size. In that case,
    identical rows are collapsed into counts, positioned with a distributed running total, and exploded again after
    repartitioning by chunk key.
    """

    def chunk_index(position: Column) -> Column:
        return F.call_function("div", position, F.lit(turns_per_part))

    key = F.struct(
        "conv_id",
        chunk_index(F.col("turn")).alias("range"),
        F.lit(0).cast("long").alias("piece"),
    )
    keyed_df = df.select(key.alias("key"), *_TURN_FIELDS)
    skewed_keys = (
        keyed_df.groupBy("key")
        .count()
        .where(F.col("count") > turns_per_part)
        .select("key")
    )
    if skewed_keys.isEmpty():
        return keyed_df

    skewed_keys = store_table(
        skewed_keys, new_scratch_path(df.sparkSession, "crowded-turns")
    )
    counts_df = (
        keyed_df.join(skewed_keys, "key", "left_semi")
        .groupBy("key", *_TURN_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    piece = F.col("piece")
    stop = F.col("copies_running")
    start = stop - F.col("copies")
    copies_in_piece = F.least(stop, (piece + 1) * turns_per_part) - F.greatest(
        start, piece * turns_per_part
    )
    split_df = (
        with_running_totals(counts_df, ["key"], _TURN_FIELDS, ["copies"])
        .withColumn(
            "piece", F.explode(F.sequence(chunk_index(start), chunk_index(stop - 1)))
        )
        .withColumn("key", F.col("key").withField("piece", piece))
        .repartition("key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies_in_piece)))
    )
    return keyed_df.join(skewed_keys, "key", "left_anti").union(
        split_df.select(keyed_df.columns)
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches `text` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _make_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    escape_text = partial(escape, template=template)

    def wrap_turn(opening: Column, markers: TurnMarkers) -> Column:
        return F.array(
            _make_segment(opening, False),
            _make_segment(escape_text(turn["text"]), markers.loss_on_text),
            _make_segment(F.lit(markers.closing), markers.loss_on_closing),
        )

    other_opening = F.replace(
        F.lit(template.other_markers.opening),
        F.lit(ROLE_PLACEHOLDER),
        escape_text(turn["role"]),
    )
    role_cases = [
        F.when(turn["role"] == role, wrap_turn(F.lit(markers.opening), markers))
        for role, markers in template.markers.items()
    ]
    return F.coalesce(*role_cases, wrap_turn(other_opening, template.other_markers))


def _run_role_state_machine(roles_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each chunk's `key` and `part` number, with the `n_parts` and final `state` of its conversation.

    Each chunk is reduced to a small map from start state to end state, and the maps are then composed in order.
    """

    def next_state(state: Column, role: Column) -> Column:
        cases = [
            F.when((state == source) & (role == role_name), target)
            for source, next_states in template.transitions.items()
            for role_name, target in next_states.items()
        ]
        return F.coalesce(*cases, F.lit(REJECTED))

    states = F.lit(template.states)
    state_map = F.map_from_arrays(
        states,
        F.transform(states, lambda state: F.aggregate("roles", state, next_state)),
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("key", F.map_entries(state_map).alias("moves")))
    )
    conversations_df = roles_df.groupBy("key.conv_id").agg(sorted_chunks.alias("parts"))
    end_state = F.aggregate(
        "parts",
        F.lit(template.first_state),
        lambda state, chunk: F.map_from_entries(chunk["moves"])[state],
    )
    states_df = conversations_df.select(
        F.col("parts.key").alias("keys"),
        F.size("parts").alias("n_parts"),
        end_state.alias("state"),
    )
    return states_df.select(
        F.posexplode("keys").alias("part", "key"), "n_parts", "state"
    )
