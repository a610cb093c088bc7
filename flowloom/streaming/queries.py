"""Queries that run the streaming jobs over all available data in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from flowloom.schemas import FLOWS, HISTORY
from flowloom.session import new_work_folder
from flowloom.sources.dataset import Dataset
from flowloom.streaming.alerts import CaptureGaps, ThresholdAlerts
from flowloom.streaming.loading import LiveMatrix
from flowloom.streaming.repeats import RouterOverlap, UniqueFlows
from flowloom.streaming.totals import DailySummaries, ResearchHourly, SlidingRates
