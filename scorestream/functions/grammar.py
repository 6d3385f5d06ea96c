"""The score line grammar as column expressions.

A score line is ``user team score ts_ms``: four ASCII integers, each with an
optional sign, separated by exactly one whitespace character, optionally
followed by trailing whitespace.  Whitespace means space, tab, line feed,
vertical tab, form feed or carriage return.  A line is valid when it has that
shape and its numbers fit their types: user and ts_ms in 64 bits, team and score
in 32 bits.

Everything here is a built-in Spark expression, so validation and parsing run
inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters a separator may be, spelled out so that no
# regex engine widens the class (Java's \s and $ have their own edge cases).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Whole-line shape: anchored at both ends with \A and \z, ASCII digits only.
LINE_PATTERN = (
    "\\A[+-]?[0-9]+(?:" + WHITESPACE_CLASS + "[+-]?[0-9]+){3}" + WHITESPACE_CLASS + "*\\z"
)

# The same shape with so few digits that every number surely fits its type.  Nearly all valid
# lines have it, so they need one match and no trial conversions.
SHORT_LINE_PATTERN = (
    "\\A[+-]?[0-9]{1,18}(?:" + WHITESPACE_CLASS + "[+-]?[0-9]{1,9}){2}"
    + WHITESPACE_CLASS + "[+-]?[0-9]{1,18}" + WHITESPACE_CLASS + "*\\z"
)


def _tokens(value: Column) -> Column:
    """The line cut at every whitespace character.

    Most lines have no whitespace but spaces.  Java cuts them at a plain character, but
    compiles any other pattern anew for every line.
    """
    other = reduce(or_, [value.contains(character) for character in "\t\n\x0B\f\r"])
    return F.when(other, F.split(value, WHITESPACE_CLASS)).otherwise(F.split(value, " "))


def parsed_fields(value: Column) -> dict[str, Column]:
    """The four fields of a line, typed; null where a field does not fit.

    Signs are read by value (``+5`` is 5) and trailing whitespace leaves no
    trace, because only the first four tokens are read.
    """
    tokens = _tokens(value)
    return {
        "user_id": F.get(tokens, 0).try_cast("bigint"),
        "team_id": F.get(tokens, 1).try_cast("int"),
        "score": F.get(tokens, 2).try_cast("int"),
        "ts_ms": F.get(tokens, 3).try_cast("bigint"),
    }


def is_valid_line(value: Column) -> Column:
    """True when the line matches the grammar and every field fits its type.

    Never null: a null line is invalid.
    """
    fields = parsed_fields(value)
    fits = F.lit(True)
    for field in fields.values():
        fits = fits & field.isNotNull()
    return F.coalesce(value.rlike(SHORT_LINE_PATTERN) | (value.rlike(LINE_PATTERN) & fits), F.lit(False))


def valid_feed_row() -> Column:
    """A typed feed row is usable when team, score and event time are all set."""
    return (
        F.col("team_id").isNotNull()
        & F.col("score").isNotNull()
        & F.col("ts_ms").isNotNull()
    )
