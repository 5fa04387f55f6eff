"""Broadcast variables for instances of classes defined in this package."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class SharedBroadcast(Generic[T]):
    """Broadcast a small read-only object. Unlike a plain broadcast, this also ships its class."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = value

    @property
    def value(self) -> T:
        """The broadcast object, deserialized on first access."""
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled, "_value": None}
