"""Merged films against a plain computation that decomposes titles character by character."""

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from reelrank.functions.title_keys import title_key
from reelrank.plans import duplicates
from table_checks import tables_dir

CATALOG = "movie_id long, title_year string, genres string"


def plain_films(catalog: list[dict], ratings: list[dict]) -> list[tuple]:
    groups, titles = {}, {}
    for row in catalog:
        match = re.match(r"(.*[^ ]) *\(([0-9]{4})\)\Z", row["title_year"].strip(" "))
        if not match:
            continue
        title, year = match[1], int(match[2])
        lowered = title.lower()
        if lowered.endswith(", the"):
            lowered = f"the {lowered[:-5]}"
        key = "".join(c for c in unicodedata.normalize("NFD", lowered) if unicodedata.category(c)[0] in "LN")
        groups.setdefault((year, key or row["movie_id"]), set()).add(row["movie_id"])
        titles[row["movie_id"]] = title
    values = {}
    for row in ratings:
        if row["rating"] is not None:
            values.setdefault(row["movie_id"], []).append(row["rating"])
    found = []
    for (year, _), ids in groups.items():
        own = [v for i in ids for v in values.get(i, [])]
        mean = float((Decimal(sum(own)) / len(own)).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if own else None
        found.append((min(ids), titles[min(ids)], year, sorted(ids), len(own), mean))
    return sorted(found)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merged_films(spark, which):
    d = tables_dir(which)
    read = lambda t: pq.read_table(f"{d}/{t}.parquet").to_pylist()
    got = sorted(tuple(r) for r in duplicates.merge_duplicate_movies(spark, d).collect())
    assert got == plain_films(read("movie_catalog"), read("user_ratings"))


def test_same_films(spark):
    rows = [(5, "Amélie (2001)"), (3, "AMELIE! (2001)"), (4, "Amelie (2002)"), (7, "Harbor, The (1990)"), (8, "The Harbor(1990)"), (8, "The Harbor(1990)"),
            (9, "!!! (1999)"), (10, "?? (1999)"), (11, "東京 物語 (1953)"), (12, "東京物語 (1953)"), (13, "No year"), (14, "가 (1960)"), (15, "가 (1960)")]
    got = duplicates.same_films(spark.createDataFrame([(*r, None) for r in rows], CATALOG)).collect()
    assert sorted(r.movie_ids for r in got) == [[3, 5], [4], [7, 8], [9], [10], [11, 12], [14, 15]]
    assert {r.film_id: r.title for r in got}[3] == "AMELIE!"
    assert title_key("Ça, The") == "theca" and title_key(None) is None
