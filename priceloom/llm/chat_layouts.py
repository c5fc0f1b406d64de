"""Normalize prompts, instructions and message lists into turns by schema fingerprint, using native Spark SQL.

A row's fingerprint is a hash of its non-null nested field paths. It selects a layout, which maps those fields to
turns. A single table can therefore mix layouts, for example when JSON files from many sources are read together.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Maps speaker names in shared-chat exports to standard roles.
_SPEAKER_ROLES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)


@dataclass(frozen=True)
class FixedRoleSource:
    """Source of one turn with a fixed role, whose text is the non-empty fields joined by blank lines.

    An optional turn is omitted when its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, schema_paths: frozenset[str]) -> Column:
        parts = (
            F.nullif(_resolve_field_path(path).cast("string"), F.lit(""))
            for path in self.paths
            if path in schema_paths
        )
        turns = F.array(_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class DynamicRoleSource:
    """Source of turns whose role is read from the data: one per row, or one per element for array paths."""

    role_path: str
    text_path: str
    renamed_roles: tuple[tuple[str, str], ...] = ()

    def turns(self, schema_paths: frozenset[str]) -> Column:
        roles, texts = (
            (
                _resolve_field_path(path)
                if "[]" in path
                else F.array(_resolve_field_path(path))
            )
            for path in self._paths
        )
        return F.zip_with(
            roles, texts, lambda role, text: _turn_struct(self._renamed(role), text)
        )

    @property
    def _paths(self) -> tuple[str, str]:
        return self.role_path, self.text_path

    def _renamed(self, role: Column) -> Column:
        return F.coalesce(
            *(F.when(role == old, new) for old, new in self.renamed_roles),
            role.cast("string"),
        )


@dataclass(frozen=True)
class ChatLayout:
    """An input layout identified by `paths`, such as ``messages[].role``, whose `sources` produce its turns in order.

    Turns are numbered from 0, unless `number_path` specifies a field containing the row's turn number.
    """

    name: str
    paths: tuple[str, ...]
    sources: tuple[FixedRoleSource | DynamicRoleSource, ...]
    number_path: str | None = None


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    system_source = FixedRoleSource(
        "system", ("system", "system_prompt"), optional=True
    )
    return ChatLayout(
        name,
        (prompt_paths[0], response_path),
        (
            system_source,
            FixedRoleSource("user", prompt_paths),
            FixedRoleSource("assistant", (response_path,)),
        ),
    )


def _message_list_layout(name: str, role_path: str, text_path: str) -> ChatLayout:
    return ChatLayout(
        name,
        (role_path, text_path),
        (DynamicRoleSource(role_path, text_path, _SPEAKER_ROLES),),
    )


LAYOUTS = (
    ChatLayout(
        "turn_rows",
        ("turn", "role", "text"),
        (DynamicRoleSource("role", "text"),),
        number_path="turn",
    ),
    _message_list_layout("messages", "messages[].role", "messages[].content"),
    _message_list_layout(
        "logged_request", "request.messages[].role", "request.messages[].content"
    ),
    _message_list_layout(
        "shared_chat", "conversations[].from", "conversations[].value"
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema; ``[]`` marks an array."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{prefix}.{field.name}" if prefix else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: Sequence[str]) -> str:
    return sha256(",".join(sorted(paths)).encode()).hexdigest()


def normalize_turns(
    df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS, *, id_col: str = "conv_id"
) -> DataFrame:
    """Return one row per turn with conv_id, turn, role, text and the source layout name, without a shuffle.

    Each row uses the first layout whose fields are all non-null, falling back to the first partial match and then
    the first layout in the schema. Null roles and texts become empty strings, rows without turns are dropped, and
    duplicates are kept. Columns not used by any layout are ignored. Raises ValueError if no layout fits the schema.
    """
    schema_paths = frozenset(field_paths(df.schema))
    candidate_layouts = [
        layout for layout in layouts if schema_paths.issuperset(layout.paths)
    ]
    if not candidate_layouts:
        raise ValueError(f"no layout fits the fields {sorted(schema_paths)}")

    full_matches, partial_matches = [], []
    for layout in candidate_layouts:
        row_fingerprint = _row_fingerprint(layout.paths)
        layout_turns = _extract_layout_turns(layout, schema_paths)
        subsets = (
            subset
            for size in range(1, len(layout.paths))
            for subset in combinations(layout.paths, size)
        )
        full_matches.append(
            F.when(row_fingerprint == fingerprint(layout.paths), layout_turns)
        )
        partial_matches.append(
            F.when(
                row_fingerprint.isin([fingerprint(subset) for subset in subsets]),
                layout_turns,
            )
        )
    turns = F.coalesce(
        *full_matches,
        *partial_matches,
        _extract_layout_turns(candidate_layouts[0], schema_paths),
    )
    return df.select(F.col(id_col).alias("conv_id"), F.inline(turns))


def _row_fingerprint(paths: Sequence[str]) -> Column:
    """Compute the `fingerprint` of the subset of `paths` that are non-null in each row."""
    non_null_paths = (
        F.when(_resolve_field_path(path).isNotNull(), path) for path in sorted(paths)
    )
    return F.sha2(F.concat_ws(",", *non_null_paths), 256)


def _extract_layout_turns(layout: ChatLayout, schema_paths: frozenset[str]) -> Column:
    def add_turn_metadata(turn: Column, index: Column) -> Column:
        turn_number = (
            (_resolve_field_path(layout.number_path) if layout.number_path else index)
            .try_cast("long")
            .alias("turn")
        )
        layout_name = F.lit(layout.name).alias("layout")
        return F.struct(
            turn_number,
            turn["role"].alias("role"),
            turn["text"].alias("text"),
            layout_name,
        )

    return F.transform(
        F.concat(*(source.turns(schema_paths) for source in layout.sources)),
        add_turn_metadata,
    )


def _resolve_field_path(path: str) -> Column:
    root, *nested_fields = path.replace("[]", "").split(".")
    return reduce(lambda column, name: column[name], nested_fields, F.col(root))


def _turn_struct(role: Column, text: Column) -> Column:
    role, text = (
        F.coalesce(column.cast("string"), F.lit("")) for column in (role, text)
    )
    return F.struct(role.alias("role"), text.alias("text"))
