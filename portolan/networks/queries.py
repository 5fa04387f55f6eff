"""Queries on the six country networks built from a data directory's latest three years."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.operators import graph
