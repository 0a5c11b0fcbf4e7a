"""Latest-record snapshot per loan from the payment history read as a stream.

The snapshot table itself is the state: each micro-batch is reduced to its
latest record per loan and merged as a run (see ``sources.snapshot``), so the
table isn't rewritten for every batch. The larger period wins, so a replayed
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.base import job_folder
from riskframe.plans.history import latest_rows, snapshot_rows
from riskframe.sources.snapshot import merge_run, read_runs
from riskframe.streaming.common import read_stream, run_available


def stream_history_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the snapshot stream over all available history and return the snapshot table."""
    out = job_folder(spark, "stream_history_snapshot", out_dir)
    table = f"{out}/snapshot"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_run(batch, table, latest_rows, batch_id)

    history = snapshot_rows(read_stream(spark, data_dir, "loan_history", source, max_files_per_trigger))
    query = (history.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return read_runs(spark, table, history.schema, latest_rows)
