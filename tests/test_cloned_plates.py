"""Cloned plates: few rows are sent twice, and matches across the borders of cells are found."""

import random

from pyspark.sql import functions as F

from sluice.operators.patterns import cloned_sightings, in_cells


def test_few_sightings_are_sent_twice(spark):
    assert 640 <= in_cells(spark.range(640).withColumnRenamed("id", "time"), "time", 5).count() <= 760


def test_flags_equal_those_of_all_pairs(spark):
    """Made-up sightings, dense enough that every border between cells has matches on both sides."""
    pick = random.Random(5)
    rows = [(n, pick.choice("ab"), pick.randrange(-70, 200), pick.choice(["x", "x", "x", "y", "z"])) for n in range(120)]
    df = spark.createDataFrame(rows, "arrival long, car string, time long, place string")
    found = cloned_sightings(df, "car", "time", "place", F.col("arrival"), 5).where("flagged")
    assert sorted(row["arrival"] for row in found.collect()) == [
        n for n, car, time, place in rows
        if any(m < n and c == car and p != place and abs(t - time) <= 5 for m, c, t, p in rows)]
