"""Queries that replay the stored tables through the streaming jobs and return each job's final table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.scaling.scratch import scratch_folder
from fleetgauge.sources.filesystem import create_unique_folder
from fleetgauge.streaming.gauges import GaugeStream, LatestGauges
from fleetgauge.streaming.incidents import SilentDevices, ThresholdAlerts
from fleetgauge.streaming.polls import CollectorStream, PollStream
from fleetgauge.streaming.relay import LogRelay
from fleetgauge.streaming.windows import DeliveryErrors, GaugeWindows

_MIRROR_ENDPOINT_URL = "http://mirror.invalid:4318/v1/metrics"
