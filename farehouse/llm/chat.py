"""Render conversations as training text, with round-trip validation.

A chat template defines a small grammar. Each turn is rendered, parsed and compared with its source,
falling back to stricter escaping until the two match. Ordinary text is left unchanged, and content
can never open or close a turn. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around each turn.

    Content is escaped by writing a character as ``&#N;`` with its code point. So no control string
    may hold ``&`` or start with ``#``, ``;`` or a digit, and none may contain another.

    Attributes:
        roles: For each role, what opens and what closes its turns.
        other_role: For any other role, what stands before its name, after it, and after the text.
    """

    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]

    def __post_init__(self) -> None:
        markers = self.markers
        openers = [pair[0] for pair in self.roles.values()]
        if any(not m or "&" in m or m[0] in "#;0123456789" for m in markers):
            raise ValueError("A control string clashes with the escapes.")
        has_nested = any(
            inner in outer for inner in markers for outer in markers if inner != outer
        )
        if (
            not openers
            or has_nested
            or len({*openers, self.other_role[0]}) <= len(openers)
        ):
            raise ValueError("The control strings don't tell the roles apart.")

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        return sorted(
            {
                marker
                for delimiters in (*self.roles.values(), self.other_role)
                for marker in delimiters
            }
        )

    @property
    def initials(self) -> list[str]:
        """The characters with which control strings start."""
        return sorted({marker[0] for marker in self.markers})

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Return escape functions from least to most strict. The last one always round-trips."""
        entity_pattern = _alternation_regex(
            _escape_char(char)[1:] for char in ["&", *self.initials]
        )

        def escape_ambiguous(text: Column) -> Column:
            text = regexp_replace(text, f"&(?={entity_pattern})", _escape_char("&"))
            for marker in self.markers:
                text = replace(
                    text, lit(marker), lit(_escape_char(marker[0]) + marker[1:])
                )
            return text

        def escape_all(text: Column) -> Column:
            for char in ["&", *self.initials]:
                text = replace(text, lit(char), lit(_escape_char(char)))
            return text

        return [lambda text: text, escape_ambiguous, escape_all]

    def unescape(self, text: Column) -> Column:
        """Decode escape sequences to restore the original content."""
        for char in [*self.initials, "&"]:
            text = replace(text, lit(_escape_char(char)), lit(char))
        return text

    def render(
        self, role: Column, text: Column, escape: Callable[[Column], Column]
    ) -> Column:
        """Render a turn as a struct of ``opening``, ``content`` and ``closing``."""
        role_prefix, role_suffix, default_closer = map(lit, self.other_role)
        opening = concat(role_prefix, escape(role), role_suffix)
        closing = default_closer
        for name, (opener, closer) in self.roles.items():
            opening = when(role == name, opener).otherwise(opening)
            closing = when(role == name, closer).otherwise(closing)
        return _struct(opening=opening, content=escape(text), closing=closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with a ``role`` and ``text``.

        Content extends to the next control string of any kind, so the parser never backtracks. If
        that string is not the matching closing delimiter, the turn gets a null role.
        """
        role_prefix, role_suffix, default_closer = self.other_role
        marker_pattern = _alternation_regex(self.markers)
        content_pattern = (
            f"((?:[^{re.escape(''.join(self.initials))}]+|(?!{marker_pattern}).)*+)"
        )
        other_role_pattern = (
            f"{re.escape(role_prefix)}{content_pattern}{re.escape(role_suffix)}"
        )
        opener_pattern = _alternation_regex(pair[0] for pair in self.roles.values())
        turn_pattern = f"(?s)(?:({opener_pattern})|{other_role_pattern}){content_pattern}({marker_pattern})?"

        def parse_turn(turn: Column) -> Column:
            opener, name, text, closer = (
                regexp_extract(turn, turn_pattern, n) for n in range(1, 5)
            )
            map_args = [
                arg
                for role, pair in self.roles.items()
                for arg in ("".join(pair), role)
            ]
            role_lookup = create_map(
                *map(lit, map_args), lit(default_closer), self.unescape(name)
            )
            role = try_element_at(role_lookup, concat(opener, closer))
            return _struct(role=role, text=self.unescape(text))

        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )


INSTRUCT = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    target_role: str = "assistant",
) -> DataFrame:
    """Build one training text per conversation from rows of ``conv_id, turn, role, text``.

    The result has ``conv_id``; ``formatted``; ``loss_spans``, the zero-based ``start`` and the
    ``length`` in UTF-8 bytes of the content of each ``target_role`` turn; and ``round_trips``,
    whether parsing the full text exactly reproduces the source turns.

    A null text or role is treated as an empty string. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    are dropped and extra columns are ignored. Empty input yields empty output. Each conversation
    is collected into a single value, so it must fit in a task's memory.
    """
    role, text = col("role"), col("text")
    cleaned_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )

    def null_unless_round_trips(parts: Column) -> Column:
        parsed = template.parse(concat(parts.opening, parts.content, parts.closing))
        return when(parsed == array(struct(role, text)), parts)

    candidates = (
        null_unless_round_trips(template.render(role, text, e))
        for e in template.escapes()
    )
    error = raise_error(
        concat(lit("No escape fits a turn of conversation "), "conv_id")
    )
    rendered_df = cleaned_df.select("*", inline(array(coalesce(*candidates, error))))

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    turn_text = concat("opening", "content", "closing")
    end_offset = F.sum(octet_length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("content")
    span = _struct(
        start=(end_offset - octet_length("closing") - length).cast("int"), length=length
    )
    spans_df = rendered_df.select(
        "conv_id",
        _struct(span=span, whole=turn_text, source=struct(role, text)).alias("turn"),
    )
    conversations_df = spans_df.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    conversations_df = conversations_df.withColumn(
        "formatted", array_join("turns.whole", "")
    )
    target_turns = F.filter("turns", lambda turn: turn.source.role == target_role)
    return conversations_df.select(
        "conv_id",
        "formatted",
        target_turns["span"].alias("loss_spans"),
        (template.parse(col("formatted")) == col("turns.source")).alias("round_trips"),
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Extract and unescape the content of each loss span, then concatenate without a separator."""

    def extract_spans(data: Column) -> Column:
        parts = transform(
            spans, lambda span: substring(data, span.start + 1, span.length)
        )
        return array_join(transform(parts.cast("array<string>"), template.unescape), "")

    # Bind the binary cast to a lambda variable so it is evaluated once, keeping the cost linear in
    # the conversation length.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def _escape_char(char: str) -> str:
    return f"&#{ord(char)};"


def _alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))
