"""Ship the library's task-side Python code with each job.

Functions that run inside tasks (pandas groups, stateful stream functions)
are pickled by value, so executors need only PySpark, pandas and numpy, not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
