"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""
from rigflow.functions.text import (
    NUMBER_PATTERN,
    WHITESPACE,
    count_commas,
    is_number,
    split_commas,
    strip_ws,
    to_instant,
    to_long,
    to_number,
)

__all__ = [
    "NUMBER_PATTERN", "WHITESPACE", "count_commas",
    "is_number", "split_commas", "strip_ws", "to_instant", "to_long",
    "to_number",
]
