"""Parse ``"Title (year)"`` fields and pipe-separated genre lists.

Catalog files pack the release year into the title.  Several rules for finding it
are in use; each is a pair of Java regular expressions applied to the title field
after trimming ASCII spaces:

* ``trailing``   -- four digits in parentheses at the very end (the default)
* ``any_digits`` -- any number of digits in parentheses at the very end
* ``first``      -- the first four-digit year anywhere; the title is the text before
  the last such year, and text after the year is allowed
* ``remove_year``-- year from trailing parentheses; the title is the raw field with
  every ``" (year)"`` deleted (see :func:`remove_year_title`)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title in group 1, year in group 2, applied to the space-trimmed field.
TRAILING_YEAR = r"^(.*[^ ]) *\(([0-9]{4})\)$"
ANY_DIGITS_YEAR = r"^(.*[^ ]) *\(([0-9]+)\)$"
# First-year rule: the year is the first "(dddd)"; the title the text before the last one.
FIRST_YEAR = r"\(([0-9]{4})\)"
TITLE_BEFORE_LAST_YEAR = r"^(.*[^ ]) *\([0-9]{4}\)"

YEAR_RULES = ("trailing", "any_digits", "first", "remove_year")

# The marker a catalog uses for a movie without genres.
NO_GENRES = "(no genres listed)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_and_year(field: str | Column, rule: str = "trailing") -> tuple[Column, Column]:
    """Return ``(title, year)`` columns; both are null when the rule finds no usable year.

    An empty title also comes back as null, so a later null check drops the row.
    """
    if rule not in YEAR_RULES:
        raise ValueError(f"unknown year rule {rule!r}; expected one of {YEAR_RULES}")
    raw = _col(field)
    if rule == "remove_year":
        return remove_year_title(raw)
    trimmed = F.trim(raw)
    if rule in ("trailing", "any_digits"):
        pattern = TRAILING_YEAR if rule == "trailing" else ANY_DIGITS_YEAR
        # Without a match both groups come back empty, which the nulls below turn into a drop.
        title = F.regexp_extract(trimmed, pattern, 1)
        year = F.nullif(F.regexp_extract(trimmed, pattern, 2), F.lit("")).try_cast("int")
    else:
        year = F.nullif(F.regexp_extract(trimmed, FIRST_YEAR, 1), F.lit("")).try_cast("int")
        title = F.regexp_extract(trimmed, TITLE_BEFORE_LAST_YEAR, 1)
    return F.nullif(title, F.lit("")), year


# Unicode white space, as stripped by a plain "strip" of the whole field.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TRAILING_SPACE = r"(?U)\s+$"
_TRAILING_DIGITS_IN_PARENS = r"\(([0-9]+)\)$"


def remove_year_title(field: str | Column) -> tuple[Column, Column]:
    """Single-process rule: year from trailing ``(digits)``; title with each ``" (year)"`` removed.

    The year must end the field once surrounding white space is removed.  The title is
    the untrimmed field with every literal ``" (<year>)"`` deleted (year printed without
    leading zeros), then trailing white space removed; leading spaces stay.
    """
    raw = _col(field)
    stripped = F.regexp_replace(raw, _EDGE_SPACE, "")
    digits = F.regexp_extract(stripped, _TRAILING_DIGITS_IN_PARENS, 1)
    year = F.when(digits != "", digits.try_cast("int"))
    needle = F.concat(F.lit(" ("), year.cast("string"), F.lit(")"))
    title = F.regexp_replace(F.replace(raw, needle, F.lit("")), _TRAILING_SPACE, "")
    title = F.when(year.isNotNull(), F.nullif(title, F.lit("")))
    return title, year


def is_untagged(genres: str | Column) -> Column:
    """True for a null genre list or one wholly in parentheses, such as the no-genre marker."""
    g = _col(genres)
    return g.isNull() | (g.startswith("(") & g.endswith(")"))


def genre_tokens(genres: str | Column) -> Column:
    """Array of the non-empty ``|``-separated tokens; case and repeats kept."""
    return F.filter(F.split(_col(genres), r"\|"), lambda t: t != "")
