"""Registry of batch and streaming jobs, used by the CLI and by schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from advertmill import plans
from advertmill.streaming.beacons import count_arms, match_presses
from advertmill.streaming.exposures import log_per_view_exposures, log_sticky_exposures
from advertmill.streaming.links import monitor_links
from advertmill.streaming.listings import queue_qualified_listings
from advertmill.streaming.sessions import track_sessions
from advertmill.streaming.verdicts import judge_fetches

Job = Callable[..., DataFrame]

# Maps each streaming job to its streaming source tables. Its other inputs are read as static tables.
STREAMING_SOURCE_TABLES: dict[Job, tuple[str, ...]] = {
    log_per_view_exposures: ("visits",),
    log_sticky_exposures: ("visits",),
    count_arms: ("exposure_beacons",),
    match_presses: ("exposure_beacons", "continue_events"),
    monitor_links: ("page_snapshots",),
    judge_fetches: ("page_snapshots",),
    queue_qualified_listings: ("listings",),
    track_sessions: ("visits",),
}


def get_batch_jobs() -> dict[str, Job]:
    """Return all public functions defined in the `plans` package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if job.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = job
    return jobs


def get_streaming_jobs() -> dict[str, Job]:
    """Return all streaming jobs, keyed by name."""
    return {job.__name__: job for job in STREAMING_SOURCE_TABLES}
