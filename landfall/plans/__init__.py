"""Named queries over a folder of archived raw tables.

Each public function in this package's modules takes `(spark, data_dir)` and returns one DataFrame.
They run the library's analyses and jobs against the archive, for ad hoc queries and backfills.
"""
