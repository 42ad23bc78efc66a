"""Registry of all jobs, keyed by name.

A job is a public function in a job module that takes a Spark session and the input data directory,
and returns a DataFrame.
"""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from statloom.analysis import confidence, nicotine, retail, search, weather
from statloom.models import (
    calendar_effects,
    climates,
    country_temperature,
    forecast,
    keyword_scales,
    level_shifts,
    nowcast,
    online_share,
    weather_codes,
)
from statloom.plans import (
    audits,
    build,
    catalog,
    incremental,
    landed,
    loads,
    marts,
    refresh,
    staging,
)
from statloom.streaming import ingest
from statloom.streaming import marts as live_marts

_JOB_MODULES = (
    *(landed, loads, staging, marts, build, catalog, refresh, incremental, audits),
    *(retail, confidence, weather, search, nicotine),
    *(forecast, nowcast, calendar_effects, level_shifts, online_share),
    *(country_temperature, weather_codes, climates, keyword_scales),
    *(ingest, live_marts),
)


def _discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            yield function


JOBS = {job.__name__: job for module in _JOB_MODULES for job in _discover_jobs(module)}
