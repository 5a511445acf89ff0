"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Options are keyword arguments. Jobs that write data accept `output`, which defaults to the shared scratch
directory that lasts until the application exits. `sql/` defines the jobs' results in plain SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clausemill.plans import (
    archive,
    datasets,
    documents,
    estimates,
    firms,
    maintenance,
    models,
    network,
    quality,
    research,
    sentences,
    stages,
    submissions,
    tuning,
)

Job = Callable[..., DataFrame]

MODULES = (
    datasets,
    archive,
    documents,
    sentences,
    submissions,
    firms,
    maintenance,
    quality,
    tuning,
    research,
    network,
    estimates,
    models,
    stages,
)

JOBS: dict[str, Job] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
