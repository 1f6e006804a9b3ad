"""Helpers for building complex column expressions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aggregate, array, col, lit


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference. Uses `aggregate` over
    an empty array because `transform` would deep-copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: func(bound))


def large_literal(elements: list, data_type: str) -> Column:
    """Build an array literal in Spark's contiguous binary format.

    `lit` would box every element and print them all in each of the many copies of the plan string.
    """
    spark = SparkSession.active()
    df = spark.createDataFrame(pa.table({"value": [elements]}))
    plan = df.select(col("value").cast(data_type))._jdf.queryExecution().executedPlan()
    packed_array = plan.executeCollect()[0].getArray(0)
    literal_class = spark._jvm.org.apache.spark.sql.catalyst.expressions.Literal
    return lit(literal_class(packed_array, plan.schema().fields()[0].dataType()))
