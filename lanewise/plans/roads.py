"""Batch queries for per-cycle road state and interactions between vehicles."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import convoys, directions, flow, hotspots, lanes, scenes
from lanewise.plans import inputs
from lanewise.sources.tables import estimate_row_count, read_register, read_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each vehicle's position and speed per cycle."""
    return inputs.moving(spark, data_dir)


def leader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicle in front of each vehicle, and the gap to it, per cycle."""
    sample = inputs.load_report_sample(spark, data_dir)
    return lanes.compute_leader_gaps(
        lanes.split_dense_roads(inputs.load_snapshot(spark, data_dir), sample)
    )


def flow_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's speed with the flow speed of traffic alongside and ahead of it."""
    sample = inputs.load_report_sample(spark, data_dir, flow.CELL_WEIGHT)
    moving = inputs.moving(spark, data_dir)
    return flow.compute_flow_speeds(
        flow.split_skewed_roads(moving, sample and lanes.build_snapshot(sample)), sample
    )


def blocker_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest vehicle blocking each vehicle's next move."""
    return lanes.find_blockers(inputs.queues(spark, data_dir))


def free_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lanes that are clear for each vehicle's next move."""
    return lanes.free_lanes(
        inputs.queues(spark, data_dir), read_register(spark, data_dir)
    )


def entry_lanes_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lanes that a new vehicle could enter, per highway and cycle."""
    return lanes.find_open_entry_lanes(
        inputs.load_snapshot(spark, data_dir), read_register(spark, data_dir)
    )


def braking_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate braking upstream along each lane and return the affected vehicles."""
    return lanes.find_braking_chains(inputs.queues(spark, data_dir))


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each vehicle overtook another and was overtaken."""
    return flow.overtakes(inputs.queues(spark, data_dir, max_cycles=1))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles that repeatedly travel close together in the same lane into convoys."""
    return convoys.convoys(
        inputs.load_snapshot(spark, data_dir),
        inputs.load_report_sample(spark, data_dir),
    )


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mean speed on vehicle count for each highway."""
    return flow.fit_speed_density(inputs.moving(spark, data_dir))


def all_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the incoming and outgoing vehicle tables, tagging each row with its direction."""
    return directions.union_directions(
        read_table(spark, data_dir, "incoming_vehicles"),
        read_table(spark, data_dir, "outgoing_vehicles"),
    )


def lane_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupied cell's vehicle count and occupancy band, per cycle and direction."""
    return directions.compute_cell_occupancy(all_directions(spark, data_dir))


def cycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each highway's moving and collided vehicles per cycle."""
    return directions.summarize_cycle_status(all_directions(spark, data_dir))


def wreck_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wreck's clearance deadline and the number of cycles it was overdue."""
    register = read_register(spark, data_dir)
    return directions.compute_wreck_clearance(all_directions(spark, data_dir), register)


def lane_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lane capacity not blocked by wrecks, per run and direction."""
    register = read_register(spark, data_dir)
    return directions.lane_availability(all_directions(spark, data_dir), register)


def direction_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the road ahead of each moving vehicle by direction, with wrecks as obstacles."""
    return scenes.compute_lookahead(
        _load_scene_entries(spark, data_dir), read_register(spark, data_dir)
    )


def traffic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle arrival, lane change and collision probabilities per highway."""
    return scenes.estimate_event_probabilities(
        _load_scene_entries(spark, data_dir), read_register(spark, data_dir)
    )


def _load_scene_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles = all_directions(spark, data_dir)
    row_count = sum(
        estimate_row_count(spark, data_dir, f"{direction}_vehicles")
        for direction in ("incoming", "outgoing")
    )
    sample = hotspots.sample_for_skew(vehicles, row_count, flow.CELL_WEIGHT)
    entries = scenes.entries(vehicles)
    return flow.split_skewed_roads(
        entries, sample and scenes.entries(sample), scenes.SCENE_KEYS
    )
