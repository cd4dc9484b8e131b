"""Raw feed readers on small files written here, with the dirt the service sends.

All rows below are made up for the test, including the deliberately malformed values.
"""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans.ingestion import RawSource, Warehouse, ingest_deliveries, read_processed
from paddock.sources.feeds import CIRCUITS, LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS
from paddock.sources.readers import read_csv, read_json, read_raw


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_binds_by_position_and_keeps_text(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    # The header lists columns in another order; values still bind by position.
    _write(f"{root}/2021-03-21/circuits.csv",
           "name,circuitId,circuitRef,location,country,lat,lng,alt,url\n"
           "1,albert,Albert Park,Melbourne ,Australia,-37.8,144.9,10,http://x\n"
           "2,sepang,Sepang,\\N,Malaysia,2.7,101.7,\\N,http://y\n")
    df = read_raw(spark, CIRCUITS, root, "2021-03-21").orderBy("circuitId").collect()
    assert [r.circuitId for r in df] == [1, 2]
    assert df[0].location == "Melbourne "
    assert df[1].location == "\\N" and df[1].alt is None


def test_json_quoted_numbers_read_as_null_and_rows_survive(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/2021-03-21/results.json",
           '{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "points": 25, "position": 1}\n'
           '{"resultId": 2, "raceId": 1, "driverId": "7", "constructorId": 1, "points": 18, "position": "\\\\N"}\n')
    df = read_raw(spark, RESULTS, root, "2021-03-21").orderBy("resultId").collect()
    assert len(df) == 2
    assert df[1].driverId is None and df[1].position is None


def test_multiline_json_and_csv_folders(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    d = f"{root}/2021-03-28"
    _write(f"{d}/pit_stops.json", '[\n {"raceId": 1, "driverId": 1, "stop": 1, "lap": 10, "time": "14:10:00",\n'
                                  '  "duration": "26.785", "milliseconds": 26785},\n'
                                  ' {"raceId": 1, "driverId": 2, "stop": 1, "lap": 12, "time": "14:12:00",\n'
                                  '  "duration": "16:44.7", "milliseconds": 1004700}\n]\n')
    _write(f"{d}/lap_times/lap_times_split_1.csv", "1,1,1,1,1:30.100,90100\n1,1,1,1,1:30.100,90100\n")
    _write(f"{d}/lap_times/lap_times_split_2.csv", "1,2,1,2,1:31.000,91000\n")
    _write(f"{d}/qualifying/qualifying_split_1.json",
           '[{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 4, "position": 1,\n'
           '  "q1": "1:20.000", "q2": "", "q3": "\\\\N"}]')
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"))
    ingest_deliveries(spark, wh, RawSource(root), ["2021-03-28"], feeds=[PIT_STOPS, LAP_TIMES, QUALIFYING])
    stops = {r.driver_id: r.duration for r in read_processed(spark, wh, PIT_STOPS).collect()}
    assert stops == {1: 26.785, 2: None}
    assert read_processed(spark, wh, LAP_TIMES).count() == 2
    q = read_processed(spark, wh, QUALIFYING).first()
    assert (q.q2, q.q3) == ("", "\\N")


def test_generic_readers(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/a.csv", "x,y\n1,2.5\n3,4.0\n")
    assert read_csv(spark, f"{root}/a.csv").columns == ["_c0", "_c1"]
    inferred = read_csv(spark, f"{root}/a.csv", header=True, infer=True)
    assert dict(inferred.dtypes) == {"x": "int", "y": "double"}
    _write(f"{root}/b.json", '{"id": 1, "when": "2021-03-01"}\n')
    inferred_json = read_json(spark, f"{root}/b.json")
    assert dict(inferred_json.dtypes) == {"id": "bigint", "when": "string"}
    assert read_json(spark, f"{root}/b.json", "id INT, when DATE").select(F.year("when")).first()[0] == 2021
