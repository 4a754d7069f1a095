"""Derived tables go on after a restart that lost the catalog."""

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from tubewatch.operators.snapshots import channel_summary
from tubewatch.sources.tables import history
from tubewatch.streaming import refresh
from tubewatch.streaming.ingest import drain
from tubewatch.streaming.state import merge_video_state


def test_refreshed_tables_survive_a_lost_catalog(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/history"
    rows = history(spark, sf001)
    early = F.col("index") % 2 == 0
    for part in (early, ~early):
        rows.where(part).write.mode("append").parquet(folder)
        # A new session with a catalog of its own, as after a restart.
        session = spark.newSession()
        for table in ("restart_summary", "restart_summary_rows", "restart_state"):
            session.sql(f"DROP TABLE IF EXISTS {table}")
        stream = lambda: refresh.history_stream(session, folder)
        drain([
            refresh.start_summary_refresh(session, stream(), "restart_summary", f"{scratch_dir}/summary", f"{scratch_dir}/c1", True),
            refresh.start_video_state_upsert(session, stream(), "restart_state", f"{scratch_dir}/state", f"{scratch_dir}/c2", True)])
    got = session.table("restart_summary")
    assert_same_rows(spark_rows(got), spark_rows(channel_summary(rows).select(got.columns)), "summary")
    assert_same_rows(spark_rows(session.table("restart_state")), spark_rows(merge_video_state(None, rows)), "state")

    # Without new rows, a restart still brings the tables back by name.
    session.sql("DROP TABLE restart_summary")
    drain([refresh.start_summary_refresh(session, stream(), "restart_summary", f"{scratch_dir}/summary", f"{scratch_dir}/c1", True)])
    assert session.table("restart_summary").count() == got.count()
