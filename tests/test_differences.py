import os
import random

import pytest

from oracle import assert_same
from wattlab.operators.differences import language_differences, value_counts
from wattlab.plans.energy_jobs import ENERGY_DIFFERENCES_SQL, energy_differences_job


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, sf):
    tables_dir = os.path.join(data_root, sf)
    assert assert_same(energy_differences_job(spark, tables_dir), ENERGY_DIFFERENCES_SQL, tables_dir, ["run_exports"]) > 0


def test_counts_every_pair_of_runs(spark):
    # Random values with many ties, close ones and far ones, negative ones included.
    rng = random.Random(5)
    runs = [(i, "b", lang, rng.choice([rng.randint(-3, 3), rng.randint(10**9, 10**9 + 40), rng.randint(0, 10**12)]))
            for i, lang in enumerate("ABC" * 60)]
    rows = spark.createDataFrame([*runs, runs[0], (-1, "b", "A", None)], "run_id long, benchmark string, language string, e long")
    result = {(r.first, r.second): r for r in language_differences(value_counts(rows, "e"), ["A", "B", "C", "D"]).collect()}
    assert set(result) == {("A", "B"), ("A", "C"), ("B", "C")}
    values = {lang: [e for _, _, of, e in runs if of == lang] for lang in "ABC"}
    for (first, second), row in result.items():
        wins = sum((x < y) + (x == y) / 2 for x in values[first] for y in values[second])
        assert (row.n_first, row.n_second, row.first_lower) == (60, 60, wins / 3600)


def test_equal_runs_have_no_score(spark):
    rows = spark.createDataFrame([(i, "b", lang, 7) for i, lang in enumerate("AABB")], "run_id long, benchmark string, language string, e long")
    row, = language_differences(value_counts(rows, "e"), ["A", "B"]).collect()
    assert (row.first_lower, row.z, row.differs) == (0.5, None, False)
