"""Current label per PET request as model answers arrive.

A streaming aggregation keeps, per ``(task, request_id)``, the answer with
the latest ``answered_at`` (ties to the larger ``answer_id``) in the state
store; that choice does not depend on arrival order, so late answers are
accepted.  In update mode each micro-batch emits only the requests it
changed, with their full current answer, and writes them as its own batch
partition (dynamic overwrite, so a replayed batch rewrites its own rows).
The current table is the row of the newest batch per request, reduced with a
partially aggregated ``max_by``: a batch costs work in proportion to what it
changed, not to every request seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .common import parquet_stream, read_partitions, write_batch_partition

CHANGES_SCHEMA = "task string, request_id long, answer_id long, response string, error string, batch long"


def _write_changes(table_path: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(
            changed.select("task", "request_id", "answer_id", "response", "error"), table_path, batch_id
        )

    return run


def start_answers_stream(
    spark: SparkSession,
    source: str,
    schema,
    state_folder: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    answers = parquet_stream(spark, source, schema, files_per_batch)
    latest = answers.groupBy("task", "request_id").agg(
        F.max_by(F.struct("answer_id", "response", "error"), F.struct("answered_at", "answer_id")).alias("c")
    ).select("task", "request_id", "c.answer_id", "c.response", "c.error")
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_write_changes(f"{state_folder}/latest"))
        .option("checkpointLocation", f"{state_folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_answers(spark: SparkSession, state_folder: str) -> DataFrame:
    """The current answer per request: its row from the newest batch."""
    changes = read_partitions(spark, f"{state_folder}/latest", CHANGES_SCHEMA)
    newest = F.max_by(F.struct("answer_id", "response", "error"), F.col("batch")).alias("c")
    return changes.groupBy("task", "request_id").agg(newest).select(
        "task", "request_id", "c.answer_id", "c.response", "c.error"
    )
