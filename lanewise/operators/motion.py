"""Speed, acceleration, projected position and collision risk per vehicle and sliding window."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.functions import kernels
from lanewise.functions.clock import window_starts
from lanewise.functions.road import cells_between, project_position
from lanewise.operators.hotspots import split_skewed_groups
from lanewise.operators.lanes import QUEUE_ORDER, with_next_vehicle
from lanewise.operators.ordering import get_top_k_rows
from lanewise.rules import VEHICLE_KEYS

SAMPLES_PER_CHUNK = 250_000
TAIL_SAMPLES = 3

VEHICLE_WINDOW_KEYS = ("plate", "highway", "window_start_s")
ROAD_WINDOW_KEYS = ("window_start_s", "highway")
SAMPLE_COLUMNS = ("unix_time", "dist", "lane")
MOTION_COLUMNS = (
    *VEHICLE_WINDOW_KEYS,
    "reports",
    "lane",
    "dist",
    "delta_time",
    "speed",
    "prev_speed",
    "acceleration",
    "future_position",
    "is_speeding",
)
RISK_COLUMNS = (*VEHICLE_WINDOW_KEYS, "lane", "dist", "future_position", "is_risky")


def assign_sliding_windows(
    reports: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Explode each report into one sample per sliding window that contains it."""
    window_start = explode(window_starts(col("unix_time"), params))
    return reports.withColumn("window_start_s", window_start).select(
        *VEHICLE_WINDOW_KEYS, *SAMPLE_COLUMNS
    )


def compute_sample_spans(samples: DataFrame) -> DataFrame:
    """Return the sample count and the first and last sample times per vehicle and window."""
    return samples.groupBy(*VEHICLE_WINDOW_KEYS).agg(*_span_aggregates())


def build_trajectories(samples: DataFrame) -> DataFrame:
    """Collect the samples of each vehicle and window into a sorted array.

    The array grows without bound with the vehicle's report count, so other operators use
    :func:`last_points` instead.
    """
    sorted_samples = sort_array(collect_list(struct(*SAMPLE_COLUMNS)))
    return samples.groupBy(*VEHICLE_WINDOW_KEYS).agg(
        *_span_aggregates(), sorted_samples.alias("samples")
    )


def count_by_window(samples: DataFrame) -> DataFrame:
    """Count reports and distinct vehicles per highway and window."""
    return (
        compute_sample_spans(samples)
        .groupBy("highway", "window_start_s")
        .agg(F.sum("reports").alias("reports"), count("*").alias("vehicles"))
    )


def last_points(samples: DataFrame, k: int = 3) -> DataFrame:
    """Return the latest ``k`` samples per vehicle and window, with the most recent ``lane``.

    Times and dists are pivoted into ``t1, d1, t2, d2, ...``, latest first. Each task emits at most
    ``k`` rows per group, so hot keys and bursts of duplicates are reduced before the shuffle.
    """

    def value_at(rank: int, name: str) -> Column:
        return F.max(when(col("place") == rank, col(name)))

    columns = []
    for rank in range(1, k + 1):
        columns += [
            value_at(rank, "unix_time").alias(f"t{rank}"),
            value_at(rank, "dist").alias(f"d{rank}"),
        ]
    latest = get_top_k_rows(
        samples, VEHICLE_WINDOW_KEYS, [desc(name) for name in SAMPLE_COLUMNS], k
    )
    return latest.groupBy(*VEHICLE_WINDOW_KEYS).agg(
        *columns, value_at(1, "lane").alias("lane")
    )


def tails_to_samples(tails: DataFrame, k: int) -> DataFrame:
    """Unpivot the output of :func:`last_points` into samples that can be merged with new ones."""
    points = [
        struct(
            col(f"t{rank}").alias("unix_time"),
            col(f"d{rank}").alias("dist"),
            when(lit(rank == 1), col("lane")).alias("lane"),
        )
        for rank in range(1, k + 1)
    ]
    return tails.select(*VEHICLE_WINDOW_KEYS, inline(array(*points))).dropna(
        subset="unix_time"
    )


def with_speed(tails: DataFrame, params: MotionParams = DEFAULT_MOTION) -> DataFrame:
    """Add speed columns from the last two points. Speed is null for one point or equal times."""
    delta_time = col("t1") - col("t2")
    speed = try_divide(cells_between("d2", "d1"), delta_time)
    return tails.withColumns(
        {
            "dist": col("d1"),
            "delta_time": delta_time,
            "speed": speed,
            "is_speeding": speed > params.max_speed,
        }
    )


def with_projection(
    tails: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Add speeds, acceleration and projected position, computed from the last three points."""
    speed = col("speed")
    prev_speed = try_divide(cells_between("d3", "d2"), col("t2") - col("t3"))
    acceleration = try_divide(speed - prev_speed, col("delta_time"))
    return with_speed(tails, params).withColumns(
        {
            "prev_speed": prev_speed,
            "acceleration": acceleration,
            "future_position": project_position(
                col("dist"), speed, acceleration, params.risk_time_s
            ),
        }
    )


def speeds(samples: DataFrame, params: MotionParams = DEFAULT_MOTION) -> DataFrame:
    """Compute the latest speed per vehicle and window."""
    return with_speed(last_points(samples, 2), params)


def compute_projections(
    samples: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Compute the latest speed, acceleration and projected position per vehicle and window."""
    return with_projection(last_points(samples, 3), params)


def aggregate_slide_tails(
    reports: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Pre-aggregate each partition's reports into a count and a ``tail`` per vehicle and slide.

    No built-in aggregate keeps only the last three samples alongside a count. This step makes
    ``collect_list`` safe: a hot key adds three samples per input chunk rather than one per report.
    """
    slide_s = params.slide_s
    samples = reports.select(*VEHICLE_KEYS, *SAMPLE_COLUMNS)
    sample_type = samples.select(*SAMPLE_COLUMNS).schema.simpleString()
    return samples.mapInArrow(
        lambda batches: (
            kernels.aggregate_slides(chunk, slide_s, TAIL_SAMPLES)
            for chunk in kernels.coalesce_batches(batches, SAMPLES_PER_CHUNK)
        ),
        f"{samples.schema.toDDL()}, reports bigint, tail array<{sample_type}>",
    )


def compute_motion_from_tails(
    grouped_tails: GroupedData, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Compute the report count and projection per group of :func:`aggregate_slide_tails` rows."""
    point_columns = {"lane": get("tail", 0).lane}
    for index in range(TAIL_SAMPLES):
        point_columns[f"t{index + 1}"] = get("tail", index).unix_time
        point_columns[f"d{index + 1}"] = get("tail", index).dist
    merged = grouped_tails.agg(
        F.sum("reports").alias("reports"),
        sort_array(flatten(collect_list("tail")), asc=False).alias("tail"),
    )
    return with_projection(merged.withColumns(point_columns), params)


def motion(samples: DataFrame, params: MotionParams = DEFAULT_MOTION) -> DataFrame:
    """Compute motion rows from samples, which may cover only some of a report's windows."""
    joined = compute_projections(samples, params).join(
        compute_sample_spans(samples), list(VEHICLE_WINDOW_KEYS)
    )
    return joined.select(*MOTION_COLUMNS)


def compute_motion_from_reports(
    reports: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Compute the full motion table with one scan of the reports and one shuffle of their tails."""
    window_start = explode(window_starts(col("unix_time"), params))
    tails = aggregate_slide_tails(reports, params).withColumn(
        "window_start_s", window_start
    )
    return compute_motion_from_tails(
        tails.groupBy(*VEHICLE_WINDOW_KEYS), params
    ).select(*MOTION_COLUMNS)


def speeding(speeds: DataFrame) -> DataFrame:
    """Return the vehicles above the speed threshold in each window."""
    return speeds.filter("is_speeding").select(*VEHICLE_WINDOW_KEYS, "speed")


def compute_fleet_counts(speeds: DataFrame, *keys: str) -> DataFrame:
    """Count total and speeding vehicle-windows, overall or grouped by ``keys``."""
    return speeds.groupBy(*keys).agg(
        count("*").alias("vehicle_count"),
        count_if("is_speeding").alias("speeding_count"),
    )


def summarize_speeding_by_window(speeds: DataFrame) -> DataFrame:
    """Return the vehicle count and the list of speeding vehicles per window."""
    return _collect_flagged_vehicles(speeds, ["window_start_s"], "speeding")


def get_top_speeders(speeds: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` plates per highway by number of speeding windows."""
    offenders = (
        speeding(speeds)
        .groupBy("highway", "plate")
        .agg(count("*").alias("speeding_windows"), F.max("speed").alias("top_speed"))
    )
    ranked = get_top_k_rows(
        offenders, ["highway"], [desc("speeding_windows"), asc("plate")], k
    )
    return ranked.select("highway", "place", "plate", "speeding_windows", "top_speed")


def with_risk(projections: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Add ``is_risky``: whether the vehicle is projected to reach the next one in its lane.

    Each lane and window sorts one row per vehicle, regardless of report frequency. Given a small
    ``sample`` of the projections, roads that are still too large are split across tasks.
    """
    if sample is not None:
        projections = split_skewed_groups(
            projections, sample, ROAD_WINDOW_KEYS, QUEUE_ORDER
        )
    reaches_next = col("future_position") >= col("next_future_position")
    return (
        with_next_vehicle(projections, [*ROAD_WINDOW_KEYS, "lane"], "future_position")
        .withColumn("is_risky", coalesce(reaches_next, lit(False)))
        .drop("next_future_position")
    )


def summarize_risk_by_window(risks: DataFrame) -> DataFrame:
    """Return the vehicle count and the list of at-risk vehicles per highway and window."""
    return _collect_flagged_vehicles(risks, ["highway", "window_start_s"], "risky")


def _span_aggregates() -> list[Column]:
    return [
        count("*").alias("reports"),
        F.min("unix_time").alias("first_time"),
        F.max("unix_time").alias("last_time"),
    ]


def _collect_flagged_vehicles(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    flagged = when(col(f"is_{flag}"), struct("plate", "speed"))
    return df.groupBy(*keys).agg(
        count("*").alias("vehicle_count"),
        count(flagged).alias(f"{flag}_count"),
        sort_array(collect_list(flagged)).alias(f"{flag}_vehicles"),
    )
