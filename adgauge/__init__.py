"""Spark jobs that find the most profitable advertising pressure for marketplace products."""

import sys

from pyspark import cloudpickle

from adgauge.assumptions import Assumptions
from adgauge.plans.recommend import recommend
from adgauge.session import build_session
from adgauge.sources.tables import Sources

__all__ = ["Assumptions", "Sources", "build_session", "recommend"]

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
