import time
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from ratingscope.session import cut_lineage


def _shuffle_files():
    return set(Path(SparkFiles.getRootDirectory()).parents[1].glob("blockmgr-*/*/shuffle_*.data"))


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    before = _shuffle_files()
    kept = cut_lineage(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    until = time.time() + 20
    while _shuffle_files() - before and time.time() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not _shuffle_files() - before
    assert kept.count() == 10 and kept.agg(F.sum("count")).first()[0] == 1000
