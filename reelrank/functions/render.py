"""Render result rows as delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters that make a text field need double quotes: in result files (the
# separator, the quote and line breaks) and in rendered result lines (also the comma).
FILE_QUOTE_TRIGGERS = (";", '"', "\n", "\r")
LINE_QUOTE_TRIGGERS = (";", ",", '"')


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_if_needed(text: str | Column, triggers=LINE_QUOTE_TRIGGERS) -> Column:
    """Wrap text holding a trigger character in double quotes, doubling inner quotes."""
    c = _col(text)
    needs = None
    for t in triggers:
        cond = c.contains(t)
        needs = cond if needs is None else needs | cond
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(c)


def decimal_text(value: str | Column, digits: int = 4) -> Column:
    """Shortest decimal text of a value holding at most ``digits`` decimals, e.g. 4.5, 2.0.

    Unlike a plain double-to-string cast this never switches to exponent notation.
    """
    text = _col(value).cast(DecimalType(38, digits)).cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def format_line(fields: list[Column], sep: str = ";") -> Column:
    """Join already-rendered fields; nulls become empty fields instead of vanishing."""
    return F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
