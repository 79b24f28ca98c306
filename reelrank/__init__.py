"""reelrank: search and rank rated catalogs (films and their viewer ratings) on Spark.

The library cleans a raw catalog (title with a packed release year, pipe-separated
genres), averages viewer ratings per item, filters by genre, release year and title
pattern, and returns the best-rated or newest N items per genre.  Everything is
expressed with DataFrame / Spark SQL operators so Catalyst and adaptive query
execution choose the physical plan.

Sub-packages:

* ``functions``  -- column expressions (title/year parsing, rounding, text rendering)
* ``operators``  -- DataFrame-to-DataFrame building blocks (cleaning, means, ranking,
  searches, reports, estimates, rating models)
* ``sources``    -- readers and writers (tables, delivered CSV lines, files, stored tables)
* ``plans``      -- end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  -- Structured Streaming jobs over the rating event stream
"""

from reelrank.operators.search import Search

__all__ = ["Search"]
