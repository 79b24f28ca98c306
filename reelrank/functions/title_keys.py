"""Keys under which titles that differ only in case, accents, spaces and punctuation are equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def title_key(title: str | None) -> str | None:
    """The letters and numbers of a title, lower-cased and without accents.

    A final ``, the`` moves to the front.  Letters are decomposed canonically first, so their
    accents drop out with the spaces and punctuation.
    """
    if title is None:
        return None
    lowered = title.lower()
    if lowered.endswith(", the"):
        lowered = "the " + lowered[:-5]
    if lowered.isascii():
        return "".join(c for c in lowered if c.isalnum())
    return "".join(c for c in unicodedata.normalize("NFD", lowered) if unicodedata.category(c)[0] in "LN")


@F.pandas_udf(StringType())
def title_keys(titles: pd.Series) -> pd.Series:
    return titles.map(title_key)


def title_words(title: str | None) -> list[str]:
    """The distinct words of a title: runs of letters and numbers in lower case, without accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", title or "") if unicodedata.category(c)[0] != "M").lower()
    return sorted(set("".join(c if unicodedata.category(c)[0] in "LN" else " " for c in plain).split()))


@F.pandas_udf(ArrayType(StringType()))
def words_of_titles(titles: pd.Series) -> pd.Series:
    return titles.map(title_words)
