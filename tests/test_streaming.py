"""Final streaming results must not depend on arrival order, batching or crash recovery."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from flowloom.schemas import FLOWS, HISTORY
from flowloom.sources.daily_log import DailyLog
from flowloom.streaming import sql
from flowloom.streaming.alerts import CaptureGaps, ThresholdAlerts
from flowloom.streaming.loading import LiveMatrix
from flowloom.streaming.repeats import RouterOverlap, UniqueFlows
from flowloom.streaming.totals import DailySummaries, ResearchHourly, SlidingRates
from tests.compare import collect_sorted_rows
from tests.rows import DAY, seconds_after_noon, day, make_flow, create_flows_df

FINAL_RESULT_SQL = {
    DailySummaries: sql.STREAM_DAILY_SUMMARIES,
    ResearchHourly: sql.STREAM_RESEARCH_HOURLY,
    SlidingRates: sql.STREAM_SLIDING_RATES,
    ThresholdAlerts: sql.STREAM_THRESHOLD_ALERTS,
    CaptureGaps: sql.STREAM_CAPTURE_GAPS,
    UniqueFlows: sql.STREAM_DROP_REPEATS,
    RouterOverlap: sql.STREAM_ROUTER_OVERLAP,
    LiveMatrix: sql.STREAM_TRAFFIC_MATRIX,
}


def test_daily_log_compacts_parts_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flowloom.sources.daily_log.MERGE_AT_PARTS", 3)
    log = DailyLog(spark, str(tmp_path), FLOWS[:4], "capture_day", ["slot"])
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7, 8, 9]:
        log.append(
            create_flows_df(spark, make_flow(slot=str(batch_id))), [DAY], batch_id
        )
    assert collect_sorted_rows(log.read([DAY]), "slot") == [
        (str(n),) for n in range(10)
    ]
    assert collect_sorted_rows(log.read([DAY], before=6), "slot") == [
        (str(n),) for n in range(6)
    ]
    assert len({Path(file).parent for file in log.read([DAY]).inputFiles()}) <= 3
