"""Column expressions: names, levels, time text, range checks, encryption."""

from seatwise.functions.columns import (
    WEEKDAYS,
    as_of_literal,
    as_text,
    capacity_ok,
    course_level,
    decrypt,
    encrypt,
    encryption_key_column,
    ended_before,
    format_hhmm,
    full_name,
    grade_point_ok,
    pad_letter,
    pair_key,
    stored_seconds,
    time_readable,
    time_to_seconds,
    weekday_ok,
)

__all__ = [
    "WEEKDAYS",
    "as_of_literal",
    "as_text",
    "capacity_ok",
    "course_level",
    "decrypt",
    "encrypt",
    "encryption_key_column",
    "ended_before",
    "format_hhmm",
    "full_name",
    "grade_point_ok",
    "pad_letter",
    "pair_key",
    "stored_seconds",
    "time_readable",
    "time_to_seconds",
    "weekday_ok",
]
