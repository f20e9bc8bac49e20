"""A chat template that escapes control tokens to prevent injection, and parses formatted conversations."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

# Control tokens from other common chat formats. A tokenizer may recognize them, so they are escaped too.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)


def _to_numeric_entity(char: str) -> str:
    return f"&#{ord(char)};"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which each turn consists of `turn_start`, the role, `role_end`, the text and `turn_end`.

    In roles and texts, the first character of every control token is escaped as a numeric entity such as
    `&#60;`, as is any `&` followed by `#`. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(
            not token or re.search("^[0-9]|[&#;]", token) for token in self._controls
        ):
            raise ValueError(
                "A control string must not be empty, begin with a digit or hold one of &#;"
            )
        if (
            any(marker[0] in other[1:] for marker in markers for other in markers)
            or len(set(markers)) < 3
        ):
            raise ValueError(
                "The markers must differ, and none may begin with a character that is inside one"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _first_chars(self) -> list[str]:
        return sorted({token[0] for token in self._controls})

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("&#"), lit(f"{_to_numeric_entity('&')}#"))
        for char in self._first_chars:
            suffix_pattern = "|".join(
                re.escape(token[1:]) for token in self._controls if token[0] == char
            )
            text = regexp_replace(
                text, f"{re.escape(char)}(?={suffix_pattern})", _to_numeric_entity(char)
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in [*self._first_chars, "&"]:
            text = replace(text, lit(_to_numeric_entity(char)), lit(char))
        return text

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with its unescaped `role` and `text`."""

        def parse(turn: Column) -> Column:
            role = substring(
                substring_index(turn, self.role_end, 1),
                len(self.turn_start) + 1,
                length(turn),
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(
                split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
            ),
            parse,
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the unescaped text of all loss mask spans, in order and without a separator."""
        masked = transform(
            loss_spans,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )
        return array_join(masked, "")
