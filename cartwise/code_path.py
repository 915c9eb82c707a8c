"""Makes this package importable where the tasks run."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parent
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Adds the package to the application's Python files, once per application.

    Tasks import the functions they run by name. On a cluster where the
    package is not installed, and in a notebook that only has it on its own
    path, they would not find them.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    folder = tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-code-")
    context.addPyFile(
        shutil.make_archive(f"{folder}/{_PACKAGE.name}", "zip", root_dir=_PACKAGE.parent, base_dir=_PACKAGE.name)
    )
    _sent.add(context.applicationId)
