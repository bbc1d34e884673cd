"""Text expressions: labels, keys parsed out of names, pattern tests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOARD_TYPE = "decimal(6,1)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_ci(c, pattern: str) -> Column:
    """Unanchored regex search ignoring case (Unicode-aware)."""
    return _as_col(c).rlike("(?iu)" + pattern)


def matches(c, pattern: str) -> Column:
    """Unanchored, case-sensitive regex search."""
    return _as_col(c).rlike(pattern)


def file_name(path) -> Column:
    """The part of a path after the last ``/``."""
    return F.substring_index(_as_col(path), "/", -1)


def board_from_file(file) -> Column:
    """Board number from ``<label> - <name>.xlsx``: the text before the first `` - ``."""
    return F.substring_index(_as_col(file), " - ", 1).try_cast(BOARD_TYPE)


def board_from_label(label) -> Column:
    """Board number from ``<label>-<name>`` or ``<label> - <name>``: text before the first ``-``, trimmed."""
    return F.trim(F.substring_index(_as_col(label), "-", 1)).try_cast(BOARD_TYPE)


def board_text(board) -> Column:
    """Board number printed without a trailing ``.0``: 12.0 -> ``12``, 5.1 -> ``5.1``."""
    return F.regexp_replace(_as_col(board).cast("string"), r"\.0$", "")


def clean_email(c) -> Column:
    """Trimmed, lower-cased address."""
    return F.lower(F.trim(_as_col(c)))


def first_word(c) -> Column:
    """Text before the first space (a first name for greetings)."""
    return F.substring_index(_as_col(c), " ", 1)


def numeric_suffix(event_id) -> Column:
    """The number after the last ``|`` of an event id, as a number (``P|10`` -> 10)."""
    return F.substring_index(_as_col(event_id), "|", -1).try_cast("bigint")


# Curly quotes and dashes and the HTML entities that replace them in notice bodies.
HTML_ENTITIES = [
    ("‘", "&lsquo;"),
    ("’", "&rsquo;"),
    ("“", "&ldquo;"),
    ("”", "&rdquo;"),
    ("–", "&ndash;"),
    ("—", "&mdash;"),
]


def html_entities(c) -> Column:
    """Replace curly quotes and dashes by their HTML entities."""
    out = _as_col(c)
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def first_match(c, pattern: str) -> Column:
    """The first match of ``pattern`` (case-sensitive; look-behind allowed), NULL when there is none."""
    return F.regexp_substr(_as_col(c), F.lit(pattern))


def replace_first(c, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (``regexp_replace`` replaces every match).

    A lazy prefix anchored at the start finds the first match; group
    references in ``replacement`` are shifted past the prefix group.
    """
    shifted = re.sub(r"\$(\d)", lambda m: "$" + str(int(m.group(1)) + 1), replacement)
    return F.regexp_replace(_as_col(c), f"(?s)^(.*?)(?:{pattern})", "$1" + shifted)


def replace_all(c, pattern: str, replacement: str) -> Column:
    """Replace every match of ``pattern``."""
    return F.regexp_replace(_as_col(c), pattern, replacement)


def separate(c, sep: str, n: int) -> list[Column]:
    """Split on the regex ``sep`` into ``n`` pieces: extra pieces are dropped, missing ones are NULL."""
    parts = F.split(_as_col(c), sep)
    return [F.get(parts, i) for i in range(n)]


def upper_trim(c) -> Column:
    """Upper-cased with outer white space of any kind removed."""
    return F.upper(F.regexp_replace(_as_col(c), r"^\s+|\s+$", ""))


def null_if_match(c, pattern: str) -> Column:
    """NULL where the whole value matches ``pattern`` (such as ``N/A``), else the value."""
    x = _as_col(c)
    return F.when(~x.rlike(f"^(?:{pattern})$") | x.isNull(), x)
