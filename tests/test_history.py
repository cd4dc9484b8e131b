"""Row history of whole rows: appends with duplicates, deletes, and as-of reads of every version."""

from collections import Counter

from pyspark.sql import functions as F

from paddock.operators.history import as_of_version, empty_history, record_version

SCHEMA = "driver_id INT, forename STRING"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_version_reads_back_with_its_duplicates(spark):
    # Made-up pit crew rows for the test: copies, a row that leaves and returns, an empty version and an unchanged one.
    versions = [["jack", "jack", "gun"], ["jack", "gun", "fuel"], [], ["jack", "jack", "jack"], ["jack", "jack", "jack"], ["gun"]]
    states = [[(len(name), name) for name in names] for names in versions]
    history = empty_history(spark.createDataFrame([], SCHEMA).schema, spark)
    for version, state in enumerate(states, start=1):
        history = record_version(history, spark.createDataFrame(state, SCHEMA), version).checkpoint()
    for version, state in enumerate(states, start=1):
        assert rows(as_of_version(history, version).select("driver_id", "forename")) == Counter(state), version
    assert history.filter(F.col("valid_to").isNull()).count() == 1


def test_reads_before_the_retention_cutoff_fail(spark, data_dir):
    import os

    import pytest

    from paddock.plans import driver_master
    from paddock.sources.readers import read_table

    updates = read_table(spark, os.path.join(data_dir, "odd"), "driver_updates")
    last = driver_master.last_version(spark, updates)
    oldest = driver_master.oldest_readable_version(updates)
    assert 1 < oldest <= last
    with pytest.raises(ValueError):
        driver_master.as_of_version_retained(updates, oldest - 1)
    for v in (oldest, last):
        got = driver_master.as_of_version_retained(updates, v)
        want = driver_master.as_of_version(spark, updates, v)
        assert rows(got) == rows(want)
