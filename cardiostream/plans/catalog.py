"""Catalog of the named queries and of the DuckDB SQL that restates their results."""

from __future__ import annotations

from . import (deliveries, deliveries_sql, exam_log, exam_log_sql, latest_table, latest_table_sql, models, progress,
               progress_sql, record_file, record_file_sql, streams, streams_sql, topic, topic_sql)

_MODULES = [exam_log, topic, latest_table, progress, record_file, streams, deliveries, models]

#: Query name -> function of (spark, tables_dir).
QUERIES = {name: getattr(module, name) for module in _MODULES for name in dir(module)
           if not name.startswith("_") and callable(getattr(module, name))
           and getattr(getattr(module, name), "__module__", "") == module.__name__
           and name not in ("load", "load_spread", "topic_stream", "latest_exam_rows", "risk_model",
                            "publish_and_ingest")}

#: Query name -> DuckDB SQL over the tables registered as views by name.  Queries whose result
#: is random, approximate, learned or open to ties (samples, sketches, models, any-of-ties
#: dedup), or that need exact U+FFFD decoding of invalid bytes, have no entry.
ORACLE_SQL = {
    name[: -len("_SQL")].lower(): getattr(module, name)
    for module in (exam_log_sql, topic_sql, latest_table_sql, progress_sql, record_file_sql, streams_sql,
                   deliveries_sql)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
    and name[: -len("_SQL")].lower() in QUERIES
}
