"""Edge cases of the change, pick and rank operators on small rows built here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.functions.expressions import lap_time_ms, plain_decimal, race_start, token
from paddock.operators.changes import (
    assert_unique_keys,
    delete_where,
    insert_missing,
    merge_partial,
    update_where,
    upsert,
)
from paddock.operators.dedup import first_per_key, last_per_key
from paddock.operators.ranking import rank_by, rank_by_counting

SCHEMA = "k BIGINT, v STRING"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def bag(items):
    return Counter(items)


def test_upsert_null_keys_insert_and_null_values_overwrite(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], SCHEMA)
    assert rows(upsert(target, source, ["k"])) == bag([(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")])


def test_two_source_rows_for_one_key_fail(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b")], SCHEMA)
    with pytest.raises(Exception):
        assert_unique_keys(source, ["k"]).collect()


def test_insert_missing_changes_nothing_else(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "z"), (2, "b")], SCHEMA)
    assert rows(insert_missing(target, source, ["k"])) == bag([(1, "a"), (2, "b")])


def test_partial_merge_updates_listed_columns_and_stamps(spark):
    schema = "k BIGINT, name STRING, score INT, created_date STRING, updated_date STRING"
    target = spark.createDataFrame([(1, "old", 5, "t0", None), (2, "keep", 1, "t0", None)], schema)
    source = spark.createDataFrame([(1, "new", 9), (3, "ins", 4)], "k BIGINT, name STRING, score INT")
    got = rows(merge_partial(target, source, ["k"], ["score"], F.lit("t1")))
    assert got == bag([(1, "old", 9, "t0", "t1"), (2, "keep", 1, "t0", None), (3, "ins", 4, "t1", None)])


def test_update_and_delete_leave_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 12)], "k BIGINT, position INT")
    updated = update_where(df, F.col("position") <= 10, {"position": F.lit(0)})
    assert rows(updated) == bag([(1, 0), (2, None), (3, 12)])
    assert rows(delete_where(df, F.col("position") > 10)) == bag([(1, 5), (2, None)])


def test_picks_group_null_keys_together(spark):
    df = spark.createDataFrame([(None, 3, "x"), (None, 1, "y"), (1, 2, "z")], "k BIGINT, o INT, v STRING")
    assert rows(first_per_key(df, ["k"], "o")) == bag([(None, 1, "y"), (1, 2, "z")])
    assert rows(last_per_key(df, ["k"], "o")) == bag([(None, 3, "x"), (1, 2, "z")])


def test_rank_gaps_and_null_last(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 1.0), ("d", None)], "n STRING, p DOUBLE")
    got = {r.n: r.rank for r in rank_by(df, "rank", [F.col("p").desc_nulls_last()]).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_counting_rank_matches_window_rank(spark):
    data = [("x", d) for d in (5, 5, 3, None, None, 9)] + [(None, 1), (None, None)]
    df = spark.createDataFrame(data, "g STRING, d INT").withColumn("id", F.monotonically_increasing_id())
    want = rank_by(df, "r", [F.col("d").desc_nulls_last()], ["g"])
    got = rank_by_counting(df, "r", ["g"], "d")
    assert rows(got.select("id", "r")) == rows(want.select("id", "r"))


def test_expressions_on_dirty_text(spark):
    # Made-up values for the test, malformed on purpose.
    df = spark.createDataFrame(
        [("2021-03-21", "14:00:00", "26.785", "1:21.300", "Ann Lee"), ("2021-03-21", "24:10:00", "16:44.7", "",
                                                                        "Solo"),
         (None, "14:00:00", "\\N", "\\N", "Two  Spaces"), ("2021-03-21", "14:60:00", "3", "1:99.000", None)],
        "d STRING, t STRING, dur STRING, q STRING, name STRING").withColumn("d", F.col("d").cast("date"))
    got = df.select(race_start("d", "t").cast("string").alias("ts"), plain_decimal("dur").alias("dur"),
                    lap_time_ms("q").alias("ms"), token("name", " ", 1).alias("second")).collect()
    assert [tuple(r) for r in got] == [
        ("2021-03-21 14:00:00", 26.785, 81300, "Lee"), (None, None, None, None), (None, None, None, ""),
        (None, 3.0, None, None)]


def test_global_rank_matches_window_rank(spark):
    from paddock.operators.ranking import global_rank

    values = [float(v % 17) for v in range(300)] + [None] * 5 + [3.5, 3.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, m DOUBLE")
    want = rank_by(df, "r", [F.col("m").desc_nulls_last()])
    for parts in (1, 4, 9):
        got = global_rank(df, "r", "m", partitions=parts)
        assert rows(got.select("id", "r")) == rows(want.select("id", "r"))
