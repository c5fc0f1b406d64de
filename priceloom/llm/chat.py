"""Render conversations as training text with a loss mask, and parse that text back, using native Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

_LAST_TURN = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Only text from `trained_roles` contributes to the loss. Within a role or text, the first character of each control
    string, and of ``&#`` itself, is escaped as a numeric character entity. This prevents turn injection, is
    reversible, and leaves ordinary text unchanged.
    """

    turn_start: str = "<s>[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    control_strings: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not {self.role_end, self.turn_end} <= set(self.control_strings):
            raise ValueError("role_end and turn_end must be control strings")
        first_chars = {control[:1] for control in self.control_strings}
        if any(
            char in "&#;0123456789" + control[1:]
            for char in first_chars
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string must open with a character found in no entity and inside no control"
            )

    def escape(self, text: Column) -> Column:
        for reserved in ("&#", *self.control_strings):
            text = F.replace(text, F.lit(reserved), F.lit(_escape_as_entity(reserved)))
        return text

    def unescape(self, text: Column) -> Column:
        for reserved in (*self.control_strings, "&#"):
            text = F.replace(text, F.lit(_escape_as_entity(reserved)), F.lit(reserved))
        return text


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    id_col: str = "conv_id",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows in any supported layout (see `normalize_turns`) as conv_id, part, text and loss_spans.

    Each span has a zero-based start and a length, both in code points. Conversations are split into parts of
    `turns_per_part` turn numbers to spread large ones across tasks; concatenate the parts in order for the full text.

    Turns are sorted by number (nulls last), then role, then text. Duplicate rows produce duplicate turns. Rows
    with a null id form one conversation, and empty input produces no rows.
    """
    turns_df = normalize_turns(df, layouts, id_col=id_col).withColumn(
        "turn", F.coalesce("turn", F.lit(_LAST_TURN))
    )
    grouped = turns_df.groupBy(
        "conv_id", F.expr(f"turn div {turns_per_part:d}").alias("part")
    )
    parts_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        )
        is_trained = turn["role"].isin(list(template.trained_roles))
        return F.struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    rendered_df = parts_df.withColumn("turns", F.transform("turns", render_turn))
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.turn_end)),
    )
    spans = _loss_spans(F.col("turns"), len(template.turn_end))
    return rendered_df.select(
        "conv_id",
        "part",
        F.array_join(turn_texts, "").alias("text"),
        spans.alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into an array of turns with their original roles and texts."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, template.role_end, 1),
            F.lit(len(template.turn_start) + 1),
        )
        body = F.substring_index(turn, template.role_end, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{template.turn_end}\E"), ""), parse_turn
    )


def extract_masked_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substr(text, span["start"] + 1, span["length"])
        ),
    )


def _escape_as_entity(reserved: str) -> str:
    return f"&#{ord(reserved[0])};{reserved[1:]}"


def _loss_spans(turns: Column, turn_end_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + F.length(turn["head"])
        length = F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + turn_end_length).alias("offset"), spans.alias("spans")
        )

    initial_value = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
