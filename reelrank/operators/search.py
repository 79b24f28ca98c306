"""The five search parameters and the row filters they switch on.

A :class:`Search` holds a title ``pattern``, a ``genres`` list, inclusive year bounds
and ``n`` rows per genre.  ``None`` switches a filter off; a bound of 0 is a real
bound, ``n=0`` asks for no rows, and a negative ``n`` is rejected.

Genre matching modes (``genre_match``):

* ``"token_ci"``    -- the genre equals a whole token of the list, ignoring case (default)
* ``"exact"``       -- the genre equals a token, case-sensitive
* ``"substring_ci"``-- the genre occurs inside the genres text, ignoring case
* ``"substring"``   -- the genre occurs inside the genres text, case-sensitive

Title matching modes (``title_match``): ``"regex"`` is an unanchored, case-sensitive
Java regular-expression search; ``"literal_ci"`` a plain-text search ignoring case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENRE_MODES = ("token_ci", "exact", "substring_ci", "substring")
TITLE_MODES = ("regex", "literal_ci")


@dataclass(frozen=True)
class Search:
    pattern: str | None = None
    genres: str | tuple[str, ...] | None = None
    year_from: int | None = None
    year_to: int | None = None
    n: int | None = None
    genre_match: str = "token_ci"
    title_match: str = "regex"

    def __post_init__(self):
        if self.n is not None and self.n < 0:
            raise ValueError("n must be None (all rows) or a non-negative number of rows per genre")
        if self.genre_match not in GENRE_MODES:
            raise ValueError(f"genre_match must be one of {GENRE_MODES}")
        if self.title_match not in TITLE_MODES:
            raise ValueError(f"title_match must be one of {TITLE_MODES}")
        if isinstance(self.genres, list):
            object.__setattr__(self, "genres", tuple(self.genres))

    def genre_text(self) -> str | None:
        """The genres argument as one ``|``-separated text."""
        if self.genres is None:
            return None
        return self.genres if isinstance(self.genres, str) else "|".join(self.genres)

    def genre_list(self) -> list[str] | None:
        """Non-empty genre tokens, untrimmed; an empty list matches nothing, ``None`` means no filter."""
        text = self.genre_text()
        if text is None:
            return None
        return [t for t in text.split("|") if t != ""]


def genre_condition(genre: Column, search: Search) -> Column | None:
    if search.genre_match in ("token_ci", "exact"):
        tokens = search.genre_list()
        if tokens is None:
            return None
        if search.genre_match == "exact":
            return genre.isin(tokens)
        return F.lower(genre).isin([F.lower(F.lit(t)) for t in tokens])
    text = search.genre_text()
    if text is None:
        return None
    if search.genre_match == "substring":
        return F.lit(text).contains(genre)
    return F.lower(F.lit(text)).contains(F.lower(genre))


def title_condition(title: Column, search: Search) -> Column | None:
    if search.pattern is None:
        return None
    if search.title_match == "regex":
        return title.rlike(search.pattern)
    return F.lower(title).contains(F.lower(F.lit(search.pattern)))


def search_condition(search: Search, title: str = "title", year: str = "year",
                     genre: str = "genre") -> Column | None:
    """AND of the supplied predicates; ``None`` when the search filters nothing."""
    parts = [
        title_condition(F.col(title), search),
        F.col(year) >= search.year_from if search.year_from is not None else None,
        F.col(year) <= search.year_to if search.year_to is not None else None,
        genre_condition(F.col(genre), search),
    ]
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def apply_search(df: DataFrame, search: Search) -> DataFrame:
    """Filter clean movie-genre rows by the search; runs before ranking."""
    cond = search_condition(search)
    return df if cond is None else df.where(cond)
