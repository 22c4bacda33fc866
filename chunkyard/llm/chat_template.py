"""Serialize chat turns to a single delimited string and parse them back."""

import re
from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from chunkyard.llm.corpus import let

_CONTROL_STRING = re.compile(r"[<\[][^<\[\\]+")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within a role or text, these delimiters and the ``reserved`` control strings are escaped by
    inserting a backslash after their first character, even if backslashes are already there. This
    prevents turn injection and makes escaping lossless. A control string must start with ``<`` or
    ``[`` and contain neither anywhere else.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        for control in self._controls:
            if not _CONTROL_STRING.fullmatch(control):
                raise ValueError(f"{control!r} cannot be escaped reversibly")

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._inside_controls(r"\\*"), r"\\")

    def unescaped(self, text: Column) -> Column:
        """Restore the original text; the inverse of :meth:`escaped`."""
        return regexp_replace(text, self._inside_controls(r"\\+") + r"\\", "")

    def heading(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escaped(role), lit(self.role_end))

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one ``role`` and ``text`` struct per turn."""

        def parse_turn(parts: Column) -> Column:
            role = self.unescaped(substr(parts[0], lit(len(self.turn_start) + 1)))
            return struct(role.alias("role"), self.unescaped(parts[1]).alias("text"))

        raw_turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            raw_turns,
            lambda turn: let(split(turn, re.escape(self.role_end), 2), parse_turn),
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each loss mask span.

        Spans are sliced from UTF-32 because its code points have a fixed width. With UTF-8, each
        slice would have to scan all preceding turns.
        """

        def extract_span(code_points: Column, span: Column) -> Column:
            span_bytes = substr(code_points, 4 * span["start"] + 1, 4 * span["length"])
            return self.unescaped(
                decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        utf32 = encode(formatted, "UTF-32")
        return let(
            utf32,
            lambda code_points: transform(
                spans, lambda span: extract_span(code_points, span)
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _inside_controls(self, backslash_pattern: str) -> str:
        """Build a zero-width regex that matches after the first character of any control string."""
        lookarounds = [
            f"(?<={re.escape(control[0])})(?={backslash_pattern}{re.escape(control[1:])})"
            for control in self._controls
        ]
        return rf"(?<=[<\[])(?:{'|'.join(lookarounds)})"
