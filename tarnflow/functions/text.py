"""Whitespace handling for stored text and raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(" \t\r\n\v\f")) == ""


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks into one space and trim. Empty results become null.

    Other Unicode whitespace is preserved because it may be intentional.
    """
    return F.nullif(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")), F.lit(""))
