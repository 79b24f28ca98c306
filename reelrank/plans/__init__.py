"""End-to-end pipelines, and jobs that run them over a folder of stored tables.

Most jobs are functions ``job(spark, tables_dir) -> DataFrame`` that read
``<tables_dir>/<table>.parquet``, run their pipeline on Spark, write what the job
delivers (files, tables) and return the result as a DataFrame.  The plain-CSV jobs
of :mod:`reelrank.plans.files` take file paths instead.
"""
