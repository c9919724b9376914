"""Connected components of a table of links, with joins and sums by key only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns, ``id`` and ``to``, with ``to <= id``.  Returns
    ``id`` and ``root`` for every id that has a smaller one in its component.

    Each round hangs an id's neighbours on the smallest of them and then lets
    each id skip to its neighbour's own smallest neighbour, so chains shrink
    by half.  Every round is saved, and all work is joins and sums by key: no
    component ever has to fit one task.
    """
    links = written(links.where("to < id").distinct(), "links")
    while True:
        lowest = written(links.groupBy("id").agg(F.min("to").alias("low")), "lowest")
        above = lowest.select(F.col("id").alias("low"), F.col("low").alias("next"))
        hung = (
            links.join(lowest, "id")
            .select(
                F.explode(
                    F.array(
                        F.struct("id", "low", F.lit(False).alias("moved")),
                        F.struct(F.col("to").alias("id"), "low", F.lit(True).alias("moved")),
                    )
                ).alias("x")
            )
            .select("x.*")
            .where("low < id")
            .groupBy("id", "low")
            .agg(F.max("moved").alias("moved"))
        )
        skipped = hung.join(above, "low", "left").select(
            "id",
            F.coalesce("next", "low").alias("to"),
            (F.col("moved") | F.col("next").isNotNull()).alias("moved"),
        )
        step = written(skipped.groupBy("id", "to").agg(F.max("moved").alias("moved")), "links")
        links = step.select("id", "to")
        if step.where("moved").isEmpty():
            return links.withColumnRenamed("to", "root")
