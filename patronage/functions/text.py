"""Strict parsing of text input from users and external systems."""

import string

from patronage.functions.sql import literal


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern. Unlike with ``$``, a trailing newline is rejected."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def parse_id(text: str) -> str:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return f"if({full_match(text, '[0-9]{1,18}')}, try_cast({text} AS bigint), NULL)"


def ascii_upper(text: str) -> str:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
