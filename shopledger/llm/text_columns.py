"""Column expressions on document texts shared by the operators of this package."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    The built-in ``lower`` does this, and faster, where a text is all ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def with_text(row: Column, columns: list[str], text: Column) -> Column:
    """The struct ``row`` of a document's columns with a new text and, where it has one, its ``n_chars``."""
    row = row.withField("text", text)
    return row.withField("n_chars", F.char_length(text).cast("bigint")) if "n_chars" in columns else row
