"""Keyed statistics over a people table (``userID, name, age, friends``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import truncating_mean


def people_mean_friends(people: DataFrame) -> DataFrame:
    """Mean friend count per age, unrounded."""
    return people.groupBy("age").agg(F.avg("friends").alias("avg_friends"))


def people_mean_friends_truncated(people: DataFrame) -> DataFrame:
    """Mean friend count per age as sum over count, truncated toward zero."""
    return (people.groupBy("age")
            .agg(truncating_mean(F.sum("friends"), F.count("friends")).alias("avg_friends")))


def people_age_histogram(people: DataFrame) -> DataFrame:
    """Number of people of each age."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def people_age_band(people: DataFrame, low: int = 13, high: int = 19) -> DataFrame:
    """People with ``low <= age <= high``, selected by SQL text over a named temp view.

    The view gets a fresh name and is dropped once the query is analysed, so
    the session's own views are never replaced.
    """
    view = f"people_{uuid.uuid4().hex[:12]}"
    people.createTempView(view)
    try:
        return people.sparkSession.sql(
            f"SELECT userID, name, age, friends FROM {view} WHERE age >= :low AND age <= :high",
            args={"low": low, "high": high})
    finally:
        people.sparkSession.catalog.dropTempView(view)


def people_younger_than(people: DataFrame, age: int = 21) -> DataFrame:
    """People strictly younger than ``age``."""
    return people.filter(F.col("age") < age).select("userID", "name", "age", "friends")


def people_project_age(people: DataFrame, years: int = 10) -> DataFrame:
    """Each person's name with the age shifted by ``years``."""
    return people.select("userID", "name", (F.col("age") + F.lit(years)).cast("int").alias("age_plus_years"))
