"""DuckDB SQL stating what the progress queries of :mod:`cardiostream.plans.progress` return."""

from __future__ import annotations

from .sql_parsing import PARSED_LOG

_COMMITTED = """
SELECT query_name, topic, "partition", arg_max(end_offset, batch_id) AS committed,
       arg_max(committed_at, batch_id) AS committed_at
FROM reader_progress GROUP BY 1, 2, 3"""

CONSUMER_LAG_PER_PARTITION_SQL = f"""
WITH c AS ({_COMMITTED}),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM exam_topic GROUP BY 1, 2)
SELECT c.query_name, c.topic, c."partition", c.committed, coalesce(e.log_end, 0) AS log_end,
       coalesce(e.log_end, 0) - c.committed AS lag, c.committed_at
FROM c LEFT JOIN e USING (topic, "partition")"""

RESUME_INGEST_FROM_PROGRESS_SQL = f"""
WITH c AS (SELECT topic, "partition", committed FROM ({_COMMITTED}) WHERE query_name = 'exam_ingest'),
p AS ({PARSED_LOG})
SELECT p.* FROM p LEFT JOIN c USING (topic, "partition")
WHERE p."offset" >= coalesce(c.committed, 0)"""
