"""The best-rated question in SQL, directly over headed CSV files.

The files are named as views with declared types; nothing is copied or loaded first.  The
statement takes the names of the views as parameters, so several runs can share a session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.titles import TRAILING_YEAR
from reelrank.plans.best_rated import BEST_RATED_COLUMNS, RESULT_ORDER
from reelrank.schemas import BEST_RATED, MOVIE_CATALOG, USER_RATINGS
from reelrank.sources.files import csv_view
from reelrank.sources.results import replace_single_file

TOP_RATED_STATEMENT = """
WITH titled AS (
  SELECT movie_id, genres, trim(title_year) AS field FROM IDENTIFIER(:movies)
  WHERE genres IS NOT NULL AND NOT (startswith(genres, '(') AND endswith(genres, ')'))
),
clean AS (
  SELECT movie_id, regexp_extract(field, :title, 1) AS title, CAST(regexp_extract(field, :title, 2) AS INT) AS year,
         explode(filter(split(genres, '[|]'), g -> g <> '')) AS genre
  FROM titled WHERE field RLIKE :title
),
means AS (
  SELECT movie_id,
         CAST(round(CAST(sum(rating) AS DECIMAL(20, 2)) / CAST(count(rating) AS DECIMAL(18, 0)), 4) AS DOUBLE) AS rating
  FROM IDENTIFIER(:ratings) WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
)
SELECT * FROM (
  SELECT genre, title, year, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) AS rank
  FROM clean JOIN means USING (movie_id)
) WHERE rank <= :n
"""


def view_of(spark: SparkSession, kind: str, path: str, schema) -> str:
    """Name the CSV files at ``path`` as a view; the same path always gets the same name."""
    name = f"csv_{kind}_{hashlib.sha1(path.encode()).hexdigest()[:10]}"
    csv_view(spark, name, path, schema)
    return name


def top_rated_csv_views(spark: SparkSession, movies_path: str, ratings_path: str, source: str, n: int = 10) -> tuple[DataFrame, str]:
    """The n best-rated films of each genre, and the folder of the file that now holds them.

    ``source`` names what the files are about: a run replaces the result of the last one with
    the same source, whatever files it read.
    """
    ranked = spark.sql(TOP_RATED_STATEMENT, args={
        "movies": view_of(spark, "movies", movies_path, MOVIE_CATALOG), "ratings": view_of(spark, "ratings", ratings_path, USER_RATINGS),
        "title": TRAILING_YEAR, "n": n,
    })
    return replace_single_file(ranked, source, "top_rated_csv_views", BEST_RATED_COLUMNS, RESULT_ORDER, BEST_RATED)
