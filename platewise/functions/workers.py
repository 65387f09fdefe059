"""Shipping Python code that runs inside Spark tasks.

Functions run by ``applyInPandas`` or ``mapInPandas`` are pickled on the
driver. Modules registered here are pickled by value, so executors need not
have the package installed (a deployment may still install it).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
