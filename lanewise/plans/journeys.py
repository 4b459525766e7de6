"""Queries on vehicle trips, vehicle presence and plate activity across highways."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import presence, trips
from lanewise.plans import inputs
from lanewise.sources.tables import read_register


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per vehicle trip."""
    return inputs.trips(spark, data_dir)


def crossing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-to-end crossing times per highway and hour."""
    return trips.crossing_times(
        inputs.trips(spark, data_dir), read_register(spark, data_dir)
    )


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect plates that are on two highways at the same time."""
    return trips.find_overlapping_trips(inputs.trips(spark, data_dir))


def highway_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers where a vehicle enters one highway within an hour of exiting another."""
    return trips.find_transfers(inputs.trips(spark, data_dir))


def exit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exit notices."""
    return presence.get_exit_notices(inputs.load_positions(spark, data_dir))


def silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that stopped reporting without exiting, as happens after a collision."""
    return presence.silent_vehicles(
        presence.classify_vehicle_states(inputs.reports(spark, data_dir))
    )


def highway_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each highway's moving, silent and exited vehicles as of the latest report."""
    return presence.highway_status(
        presence.classify_vehicle_states(inputs.reports(spark, data_dir))
    )


def observation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each plate has been observed, as a human-readable duration."""
    return presence.compute_observation_spans(inputs.reports(spark, data_dir))
