"""SQL literal formatting, for expressions too large to build with individual Column API calls."""

import math
import re

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _-]*")


def sql_literal(value: str | float) -> str:
    """Format a string or double as a SQL literal that round-trips exactly, regardless of parser escape settings."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
