"""Title chances against every possible rest of the season, and schema drift in small files made up for the tests."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from paddock.plans import feed_checks
from paddock.sources.feeds import CONSTRUCTORS, RESULTS

RESULTS_COLUMNS = "race_id BIGINT, driver_id BIGINT, position INT, points FLOAT"
RACES_COLUMNS = "race_id BIGINT, race_year INT, round INT"


def exact_chances(results, run, open_races):
    drivers, chances = {d for _, d, *_ in results}, defaultdict(float)
    for rest in product(run, repeat=open_races):
        races = Counter(run) + Counter(rest)
        total = {d: (sum(races[r] * (p or 0) for r, e, _, p in results if e == d), sum(races[r] for r, e, pos, _ in results if e == d and pos == 1)) for d in drivers}
        best = [d for d in drivers if total[d] == max(total.values())]
        for d in best:
            chances[d] += 1 / len(best) / len(run) ** open_races
    return {d: chances[d] for d in drivers}


def test_drift_between_files_and_declared_fields(spark, tmp_path):
    folder = tmp_path / "2021-03-21"
    folder.mkdir()
    (folder / "constructors.json").write_text("\n".join([
        '{"constructorId":1,"constructorRef":"a","name":null,"nationality":"x","url":"u","extra":null}', '{"constructorId":"2","constructorRef":3,"name":"b","nationality":"x"}',
        '{"constructorId":3', '{"constructorId":3} and more', '{"constructorId":3},{"constructorId":4}', "5", "", '{"constructorId":1.5}', "{}"]))
    (folder / "results.json").write_text('{"resultId":1')
    found = lambda spec: {(r.finding, r.field): r.records for r in feed_checks.schema_drift(spark, str(tmp_path), [spec], ["2021-03-21"]).collect()}
    assert found(CONSTRUCTORS) == {("new", "extra"): 1, ("retyped", "constructorId"): 2, ("retyped", "constructorRef"): 1, ("unreadable", None): 5}
    assert found(RESULTS) == {("unreadable", None): 1}
    lines = feed_checks.read_undeclared(spark, str(folder / "constructors.json"))
    assert {r.unreadable for r in lines.where("fields is null").collect()} == {'{"constructorId":3', '{"constructorId":3} and more', '{"constructorId":3},{"constructorId":4}', "5", ""}
