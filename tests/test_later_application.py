"""Stored tables outlive the application that wrote them."""

import subprocess
import sys
from pathlib import Path

from table_checks import tables_dir

RUN = """
import sys
from reelrank.plans import catalog, deliveries, stored
from reelrank.session import build_session
spark = build_session("local[4]", 4, extra={"spark.checkpoint.dir": sys.argv[1], "spark.ui.showConsoleProgress": "false", "spark.sql.warehouse.dir": sys.argv[1] + "/warehouse"})
jobs = [stored.load_landing_tables, stored.top_rated_from_tables, stored.assign_surrogate_keys, deliveries.quarantine_bad_lines,
        deliveries.merge_new_movies, deliveries.incremental_file_load, catalog.rating_quality_report]
print("\\nCOUNTS", [job(spark, sys.argv[2]).count() for job in jobs])
"""


def test_second_application_finds_the_tables(scratch_dir):
    command = [sys.executable, "-c", RUN, f"{scratch_dir}/shared", tables_dir("sf0.001")]
    runs = [subprocess.run(command, cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300) for _ in range(2)]
    first, second = ([x for x in r.stdout.splitlines() if x.startswith("COUNTS")] for r in runs)
    assert first and first == second, runs[1].stderr[-2000:]
