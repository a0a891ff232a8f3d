"""Making this library importable in executor Python workers.

Executors may not have the package on their path.  A zip of each needed package is written
once per session to a temporary folder of the machine that submits the work; ``addPyFile``
serves it to the executors from there.
"""

from __future__ import annotations

import importlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship_packages(spark: SparkSession, *packages: str) -> None:
    """Add ``packages`` (importable names) to the executors' Python path, once per session."""
    app = spark.sparkContext.applicationId
    for name in packages:
        if (app, name) in _SHIPPED:
            continue
        module = importlib.import_module(name)
        if not hasattr(module, "__path__"):  # a single file
            spark.sparkContext.addPyFile(module.__file__)
            _SHIPPED.add((app, name))
            continue
        root = os.path.dirname(os.path.abspath(module.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="feedmerge-python-"), f"{name}.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _, files in os.walk(root):
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(root)))
        spark.sparkContext.addPyFile(target)
        _SHIPPED.add((app, name))
