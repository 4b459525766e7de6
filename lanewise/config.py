"""Settings that a caller can pass to a job."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


@dataclass(frozen=True)
class MotionParams:
    """Window settings and thresholds for motion analysis.

    ``max_speed`` is in cells per second. ``risk_time_s`` is how far ahead positions are projected,
    and defaults to roughly human reaction time.
    """

    window_s: int = 30
    slide_s: int = 15
    max_speed: float = 3.0
    risk_time_s: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.window_s or self.window_s % self.slide_s:
            raise ValueError("window_s must be a positive multiple of slide_s")


@dataclass(frozen=True)
class Feed:
    """A streaming source or output sink in any format that Spark supports, with its options.

    ``key`` is the upsert key for published records.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    key: str = "_id"

    @property
    def is_files(self) -> bool:
        """Whether this feed is file-based rather than backed by a connector."""
        return self.format in FILE_FORMATS

    def collection(self, name: str) -> "Feed":
        """Return a copy of this feed that targets the named subdirectory or collection."""
        if self.path:
            return replace(self, path=f"{self.path.rstrip('/')}/{name}")
        return replace(self, options={**self.options, "collection": name})


@dataclass(frozen=True)
class JobConfig:
    """Input, output and runtime settings for a job.

    Attributes:
        output: Directory for tables, models and checkpoints. Each job uses its own subdirectory
            and resumes where it stopped when restarted with the same directory. If unset, the job
            starts from scratch in a new directory under ``spark.checkpoint.dir``.
        live: Keep running and trigger every ``trigger_s``, instead of draining the backlog once.
        trigger_s: Seconds between micro-batches of a live run.
        lateness_s: Allowed event-time lateness for reports.
        incident_lateness_s: Allowed lateness for incident log entries, which are entered manually.
        context_salts: Number of salts used to spread each sender's 30-second bucket across tasks
            while it is buffered for collision matching. Cannot change once a job has saved state.
        console: Also print a running summary after each batch, for jobs that maintain one.
        publish: Also send the job's record or appended rows to an external sink, such as a
            dashboard database. A job that produces neither fails at startup.
        feeds: Streaming sources that override the data directory's tables, keyed by table name.
        motion: Window settings and thresholds for motion analysis.
    """

    output: str | None = None
    live: bool = False
    trigger_s: float = 1.0
    lateness_s: float = 30.0
    incident_lateness_s: float = 3600.0
    context_salts: int = 16
    console: bool = False
    publish: Feed | None = None
    feeds: Mapping[str, Feed] = field(default_factory=dict)
    motion: MotionParams = MotionParams()


DEFAULT_MOTION = MotionParams()
DEFAULT_CONFIG = JobConfig()
