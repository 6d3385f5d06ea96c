"""Column expressions shared by batch and streaming jobs."""

from scorestream.functions.grammar import (
    LINE_PATTERN,
    is_valid_line,
    parsed_fields,
    valid_feed_row,
)
from scorestream.functions.timefn import event_time_of, window_start_of

__all__ = [
    "LINE_PATTERN",
    "is_valid_line",
    "parsed_fields",
    "valid_feed_row",
    "event_time_of",
    "window_start_of",
]
