"""Publishing the record file to the topic in slices, with a saved cursor.

The cursor table holds one row per run (``run_id, cursor, saved_at``); the
current cursor is the one of the largest ``run_id``.  A run sends its lines
through ``send`` (a function writing a frame of ``value`` lines, e.g. to
Kafka) and appends its new cursor only after ``send`` returns, so a failed
write leaves the cursor where it was and the slice is sent again next time
(at-least-once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .incremental import LITERAL_CAP, LITERAL_WIDTH, STEP, all_slices, literal_slice, next_slice

Send = Callable[[DataFrame], None]


def read_cursors(spark: SparkSession, path: str) -> DataFrame | None:
    """The cursor table at ``path``, or None when no run has saved one yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_position(spark: SparkSession, path: str, start: int = 0) -> tuple[int, int]:
    """(last run id, current cursor); ``(0, start)`` before the first run."""
    cursors = read_cursors(spark, path)
    if cursors is None:
        return 0, start
    row = cursors.agg(F.max("run_id").alias("run"), F.max_by("cursor", "run_id").alias("cursor")).first()
    if row["run"] is None:
        return 0, start
    return int(row["run"]), int(row["cursor"])


def save_cursors(spark: SparkSession, path: str, first_run: int, cursors: DataFrame) -> None:
    """Append cursor rows (column ``cursor``, ordered by ``r`` = 0, 1, ...) as runs from ``first_run``."""
    (cursors.select((F.col("r") + F.lit(first_run)).cast("long").alias("run_id"),
                    F.col("cursor").cast("long").alias("cursor"),
                    F.current_timestamp().alias("saved_at"))
     .write.mode("append").parquet(path))


def publish_next(spark: SparkSession, lines: DataFrame, cursor_path: str, send: Send,
                 step: int = STEP, start: int = 0, stop_at_last_id: bool = False) -> int:
    """Send lines with ``cursor <= id < cursor + step``, then save ``cursor + step``.

    ``lines`` carries ``line_no, value, id``.  Returns the new cursor.  For a
    file that keeps growing, ``stop_at_last_id`` never moves the cursor past
    the largest id present plus one, so ids appended later below the moved
    cursor are not skipped.
    """
    run, cursor = current_position(spark, cursor_path, start)
    send(next_slice(lines, F.lit(cursor), step).select("line_no", "id", "value"))
    new_cursor = cursor + step
    if stop_at_last_id:
        top = lines.agg(F.max("id")).first()[0]
        new_cursor = max(cursor, min(new_cursor, (top + 1) if top is not None else cursor))
    save_cursors(spark, cursor_path, run + 1,
                 spark.range(1).select(F.col("id").alias("r"), F.lit(new_cursor).alias("cursor")))
    return new_cursor


def publish_literal(spark: SparkSession, lines: DataFrame, cursor_path: str, send: Send,
                    step: int = STEP, width: int = LITERAL_WIDTH, cap: int = LITERAL_CAP,
                    start: int = 0) -> int:
    """Minute-by-minute producer: move the cursor by ``step`` to ``c``, then send the
    first ``cap`` lines (line order) with ``c - width < id < c``.  Returns ``c``."""
    run, cursor = current_position(spark, cursor_path, start)
    send(literal_slice(lines, F.lit(cursor), step, width, cap).select("line_no", "id", "value"))
    save_cursors(spark, cursor_path, run + 1,
                 spark.range(1).select(F.col("id").alias("r"), F.lit(cursor + step).alias("cursor")))
    return cursor + step


def publish_all(spark: SparkSession, lines: DataFrame, cursor_path: str, send: Send,
                step: int = STEP, start: int = 0) -> int:
    """Publish every line at or above the cursor, as consecutive runs of ``step`` ids.

    All lines go out in one distributed write, each tagged with its run;
    then one cursor row per run is appended.  Returns the number of runs.
    """
    run, cursor = current_position(spark, cursor_path, start)
    tagged = all_slices(lines, F.lit(cursor), step)
    top = tagged.agg(F.max("run")).first()[0]
    if top is None:
        return 0
    send(tagged.select("line_no", "id", "value", "run"))
    cursors = spark.range(int(top)).select(
        F.col("id").alias("r"), (F.lit(cursor) + (F.col("id") + 1) * F.lit(step)).alias("cursor"))
    save_cursors(spark, cursor_path, run + 1, cursors)
    return int(top)


RUNS = "run long, state string, topic_end long, saved_at timestamp"


def sent_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line that :func:`publish_unsent` has published: ``run, line_no, id``."""
    done = _runs(spark, path).where("state = 'sent'").select("run")
    try:
        return spark.read.parquet(f"{path}/lines").join(done, "run", "left_semi").select("run", "line_no", "id")
    except AnalysisException:
        return spark.createDataFrame([], "run long, line_no long, id int")


def _runs(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(RUNS).parquet(f"{path}/runs")
    except AnalysisException:
        return spark.createDataFrame([], RUNS)


def publish_unsent(spark: SparkSession, lines: DataFrame, path: str, send: Send, topic_end: Callable[[], int],
                   start: int = 0) -> int:
    """Send every line with ``id >= start`` that no earlier run sent, wherever its id lies; returns the run.

    Made for a record file that keeps growing: the record at ``path`` holds the numbers
    of the lines sent, not a bound on their ids.  A run first notes its lines and where
    the topic ends, then sends, then marks itself as sent.  If it is stopped in between,
    the next call looks whether the topic has grown since, and sends the noted lines if
    it has not, so that they arrive once.  No one else may write to the topic meanwhile.
    """
    def note(run: int, state: str, end: int) -> None:
        row = spark.range(1).select(F.lit(run).cast("long").alias("run"), F.lit(state).alias("state"),
                                    F.lit(end).cast("long").alias("topic_end"), F.current_timestamp().alias("saved_at"))
        row.write.mode("append").parquet(f"{path}/runs")

    def finish(run: int, end: int) -> None:
        noted = spark.read.parquet(f"{path}/lines/run={run}")
        if topic_end() <= end and not noted.isEmpty():
            send(lines.join(noted.select("line_no"), "line_no", "left_semi").select("line_no", "id", "value"))
        note(run, "sent", end)

    runs = _runs(spark, path).groupBy("run").agg(F.max("topic_end").alias("end"),
                                                 F.count_if(F.col("state") == "sent").alias("sent"))
    last = runs.orderBy(F.col("run").desc()).first()
    if last and not last["sent"]:
        finish(last["run"], last["end"])
    run, end = (last["run"] + 1 if last else 1), topic_end()
    unsent = lines.where(F.col("id") >= start).join(sent_lines(spark, path), "line_no", "left_anti")
    unsent.select("line_no", "id").write.mode("overwrite").parquet(f"{path}/lines/run={run}")
    note(run, "noted", end)
    finish(run, end)
    return run


def sent_report(spark: SparkSession, path: str) -> DataFrame:
    """Per run of :func:`publish_unsent`: lines sent, and those ``behind``, at or below the largest id sent before."""
    sent, runs = sent_lines(spark, path), _runs(spark, path).where("state = 'sent'").select("run").distinct()
    tops = runs.join(sent.groupBy("run").agg(F.max("id").alias("top")), "run", "left")
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    tops = tops.select("run", F.max("top").over(earlier).alias("before"))
    return (tops.join(sent, "run", "left").groupBy("run")
            .agg(F.count("line_no").alias("sent"), F.count_if(F.col("id") <= F.col("before")).alias("behind")))
