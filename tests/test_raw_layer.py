from paddock.plans.raw_layer import raw_feed_tables
from tests.compare import duck

# How each column reads in the raw layer, where that isn't its plain value.
CELLS = {("pit_stops", "duration"): "CASE WHEN regexp_full_match(duration, '[0-9]+([.][0-9]+)?') THEN duration::DOUBLE END",
         ("circuits", "lat"): "lat::VARCHAR", ("circuits", "lng"): "lng::VARCHAR", ("circuits", "alt"): "alt::VARCHAR"}


def test_fill_of_every_raw_column(spark, data_dir):
    landing = f"{data_dir}/odd"
    rows = raw_feed_tables(spark, landing).collect()
    con = duck(landing)
    for r in rows:
        value = CELLS.get((r.feed, r.column_name), r.column_name)
        want = con.execute(f"""SELECT count(*), count(*) - count(v), count(*) FILTER (typeof(v) = 'VARCHAR' AND v::VARCHAR IN ('', '\\N')), count(DISTINCT v)
            FROM (SELECT {value} AS v FROM {r.feed} WHERE file_date = '{r.file_date}')""").fetchone()
        assert (r.total_rows, r.nulls, r.null_marks, r.distinct_values) == want, r
    assert len(rows) == 3 * (9 + 8 + 5 + 9 + 18 + 7 + 6 + 9)
    assert spark.table("raw.results").count() == con.execute("SELECT count(*) FROM results").fetchone()[0]
