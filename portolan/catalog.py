"""Query registry: the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portolan.discovery import queries as discovery
from portolan.download import queries as download
from portolan.forecast import queries as forecast
from portolan.insights import queries as insights
from portolan.measures import queries as measures
from portolan.model import queries as model
from portolan.networks import queries as networks
from portolan.plans import queries as plans
from portolan.streaming import queries as streaming
from portolan.warehouse import queries as warehouse

_MODULES = (
    download,
    warehouse,
    measures,
    discovery,
    networks,
    insights,
    model,
    forecast,
    plans,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
