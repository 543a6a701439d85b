"""Named queries: one function of ``(spark, tables_dir)`` per query, listed in :mod:`.catalog`."""
