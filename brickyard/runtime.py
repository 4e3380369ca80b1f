"""Make this package importable by the Python workers of a session.

Vectorised UDFs and ``mapInPandas`` functions live in this package, so the
executors' Python workers must be able to import it. When the package is not
installed on the cluster, it is zipped once per Spark context and added with
``SparkContext.addPyFile``, which ships it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="brickyard-code-"), "brickyard.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for n in names:
                if n.endswith((".py", ".sql")):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
