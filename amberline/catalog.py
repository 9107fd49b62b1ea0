"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from amberline.plans.analysis import jobs as analysis
from amberline.plans.backlog import jobs as backlog
from amberline.plans.calibration import jobs as calibration
from amberline.plans.indicators import jobs as indicators
from amberline.plans.loading import jobs as loading
from amberline.plans.prediction import jobs as prediction
from amberline.plans.quality import jobs as quality
from amberline.plans.refresh import jobs as refresh
from amberline.plans.scoring import jobs as scoring
from amberline.streaming import jobs as streaming

_JOB_MODULES = (
    loading,
    indicators,
    scoring,
    analysis,
    backlog,
    quality,
    calibration,
    prediction,
    refresh,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
