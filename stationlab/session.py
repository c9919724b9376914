"""Where jobs keep intermediate and scratch output, and how narrow inputs are spread.

Jobs that must write before they can answer (round trips, lineage cuts) write
under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting must be there when the session is built; without it these jobs stop
with an error instead of writing to a folder that other machines cannot see.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect client."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = _context(spark)
    root = sc.getConf().get(CHECKPOINT_KEY, None) if sc is not None else None
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; build the session with it, naming a folder every executor can reach"
        )
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stationlab/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved as Parquet under the shared folder and read back.

    Cuts the lineage: later jobs reread the files instead of computing the
    rows again, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Rows spread round-robin over all cores when the input arrives in fewer splits than that.

    An archive held in a few unsplittable files (one Parquet row group, a
    gzip text file) is scanned by one task per file; CPU-heavy work such as
    decoding then runs on those few tasks only.  A large input already has
    far more splits than cores and is returned unchanged, with no shuffle.
    Where the split count cannot be read (a Spark Connect client), the input
    is returned unchanged as well.
    """
    sc = _context(df.sparkSession)
    if sc is None:
        return df
    cores = sc.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_small_parts(df: DataFrame, n_rows: int, most: int = 1_000_000) -> DataFrame:
    """The ``n_rows`` rows of ``df`` dealt so that a task holds about ``most`` of them, if it arrives in fewer parts.

    A split of a well-compressed table can hold ten million rows.
    """
    parts = math.ceil(n_rows / most)
    return df.repartition(parts) if df.rdd.getNumPartitions() < parts else df
