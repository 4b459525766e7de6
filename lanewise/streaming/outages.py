"""Outage alerts for highways that stop sending reports."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lanewise.config import JobConfig
from lanewise.functions import kernels
from lanewise.functions.road import is_exit_notice
from lanewise.operators import presence, tracks
from lanewise.operators.motion import SAMPLES_PER_CHUNK
from lanewise.sources.scratch import get_job_folder
from lanewise.streaming.runner import StreamJob, append_to_table
from lanewise.streaming.watermarks import group_by_session


def append_outage_alerts(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append an alert when a highway sends no reports for longer than the outage threshold.

    Event-time detection is exact, but the watermark advances only while some highway is reporting.
    Live mode therefore adds a processing-time timeout, appending highways to ``stall_alerts`` once
    they are idle for the threshold plus the allowed lateness. The job's result is deduplicated.
    """
    spark = positions.sparkSession
    reports = tracks.reports(positions)
    outages = (
        group_by_session(reports, ["highway"], presence.OUTAGE_S, config.lateness_s)
        .agg(
            F.max("unix_time").alias("gap_start"),
            presence.ends_in_exit().alias("after_exit"),
        )
        .drop("session_window")
    )
    outage_job = append_to_table(
        outages, get_job_folder(spark, config, "outage_alerts"), config
    )
    if not config.live:
        return outage_job
    stalls = _detect_stalled_feeds(reports, presence.OUTAGE_S + config.lateness_s)
    stall_job = append_to_table(
        stalls, get_job_folder(spark, config, "stall_alerts"), config
    )
    queries = [*outage_job.queries, *stall_job.queries]
    return StreamJob(
        queries, lambda: outage_job.read().union(stall_job.read()).distinct()
    )


def _detect_stalled_feeds(reports: DataFrame, timeout_s: float) -> DataFrame:
    """Emit a highway's latest report once it is idle for ``timeout_s`` seconds of processing time."""

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield pd.DataFrame(
                [(*key, *state.get)], columns=["highway", "gap_start", "after_exit"]
            )
            state.remove()
            return
        new_reports = [
            report for pdf in pdf_iter for report in zip(pdf.gap_start, pdf.after_exit)
        ]
        state.update(max(new_reports + [state.get] if state.exists else new_reports))
        state.setTimeoutDuration(int(timeout_s * 1000))

    heartbeats = reports.select("highway", "unix_time", is_exit_notice()).toDF(
        "highway", "gap_start", "after_exit"
    )
    # Pre-aggregate by highway within each task so a busy highway does not become a hot key.
    preaggregated = heartbeats.mapInArrow(
        lambda batches: map(
            kernels.greatest_per_key,
            kernels.coalesce_batches(batches, SAMPLES_PER_CHUNK),
        ),
        heartbeats.schema,
    )
    return preaggregated.groupBy("highway").applyInPandasWithState(
        update_state,
        heartbeats.schema,
        heartbeats.drop("highway").schema,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
