"""What arrives between runs: newly loaded snapshot rows for the stored cube, and the indicator feed.

``merge_new_rows`` applies a set of newly loaded snapshot rows to a workspace
that holds the same tables as the streaming job: only the cells the rows touch
change, a cell that loses all its rows disappears, and rerunning with the same rows
changes nothing. A merge log records the latest ``loaded_at`` merged; rows up to it
are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import read_indicator_feed
from loanwatch.streaming.snapshots import SnapshotMerger

MERGE_LOG = "merge_log"


def merged_through(ws: Workspace):
    """Latest ``loaded_at`` already merged into the workspace, or None."""
    if not ws.exists(MERGE_LOG):
        return None
    return ws.read(MERGE_LOG).agg(F.max("merged_through")).first()[0]


def merge_new_rows(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Upsert the cells touched by ``rows`` into the stored cube and return the cube."""
    done = merged_through(ws)
    if done is not None:
        rows = rows.where(F.col("loaded_at") > F.lit(done).cast("timestamp_ntz"))
    merger, top = SnapshotMerger(ws), rows.agg(F.max("loaded_at")).first()[0]
    if top is not None:
        merger(rows, 0)
        ws.append(ws.spark.createDataFrame([(top,)], "merged_through timestamp_ntz"), MERGE_LOG)
    return merger.cube()


def import_indicator_feed(ws: Workspace, path: str) -> DataFrame:
    """Read a delivered indicator feed; store its damaged lines, with the reason, as ``feed_quarantine``."""
    rows = ws.write(read_indicator_feed(ws.spark, path), "indicator_feed")
    ws.write(rows.where("reason is not null").select("line", "reason"), "feed_quarantine")
    return rows.drop("line")
