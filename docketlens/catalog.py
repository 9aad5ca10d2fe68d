"""Job registry, used by the CLI and by any caller that needs to run every job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from docketlens import models, plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Discover the job packages' public functions that take ``(spark, data_dir, ...)``."""
    registry = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, value in vars(module).items():
                if (
                    _is_job(value)
                    and value.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = value
    return registry


def _is_job(value: object) -> bool:
    if not inspect.isfunction(value):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces a job's result with default parameters, if any."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
