"""Highway telemetry analytics on Spark, for historical data and live streams."""

from lanewise.config import Feed, JobConfig, MotionParams

__all__ = ["Feed", "JobConfig", "MotionParams"]
