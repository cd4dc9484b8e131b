"""The top-ten model beats the majority-class guess on held-out seasons."""

import os

from pyspark.sql import functions as F

from paddock.plans import jobs


def test_held_out_accuracy_beats_majority(spark, data_dir):
    scored = jobs.top_ten_finish_model(spark, os.path.join(data_dir, "sf0.01"))
    stats = scored.agg(F.avg((F.col("top_ten") == F.col("predicted")).cast("double")).alias("accuracy"),
                       F.avg("top_ten").alias("share"), F.count(F.lit(1)).alias("n")).first()
    majority = max(stats.share, 1 - stats.share)
    assert stats.n > 100
    assert stats.accuracy > majority
