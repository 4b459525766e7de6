"""Registry of all queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import JobConfig
from lanewise.plans import (
    cluster,
    journeys,
    learning,
    roads,
    safety,
    store,
    streams,
    traffic,
    volumes,
    windows,
)

AREAS = (
    streams,
    store,
    windows,
    roads,
    traffic,
    journeys,
    safety,
    volumes,
    learning,
    cluster,
)

# Every public function defined in these modules is registered as a job under its own name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, config: JobConfig
) -> DataFrame:
    """Run a job, passing only the configuration arguments that its signature accepts."""
    job = JOBS[name]
    config_kwargs = {"config": config, "params": config.motion}
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        data_dir,
        **{key: value for key, value in config_kwargs.items() if key in job_params}
    )


def manages_own_tables(name: str) -> bool:
    """Return whether the job maintains its own output table, as streaming jobs do."""
    return (
        JOBS[name].__module__ == streams.__name__ or JOBS[name] is store.backlog_merge
    )
