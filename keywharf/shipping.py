"""Pickle code by value so that it can run on Python workers without this package installed."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Register a module's functions and classes for pickling by value, so that executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is registered for pickling by value.

    A regular broadcast would pickle the class by reference instead of including its definition.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
