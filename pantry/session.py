"""Making the package importable by Spark's Python workers.

Python UDFs in this package are pickled by reference, so the workers must be
able to import ``pantry``.  When the package is installed on the cluster this
is already true; when it is used from a source checkout, its parent folder is
added to the ``PYTHONPATH`` that Spark passes to worker processes.
"""

import os

from pyspark import SparkContext

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package() -> None:
    """Add the package's parent folder to the workers' PYTHONPATH if needed."""
    sc = SparkContext._active_spark_context
    if sc is None:
        return
    current = sc.environment.get("PYTHONPATH", "")
    parts = [p for p in current.split(os.pathsep) if p]
    if _PACKAGE_PARENT not in parts:
        sc.environment["PYTHONPATH"] = os.pathsep.join(parts + [_PACKAGE_PARENT])
