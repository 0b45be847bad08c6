"""Store names and monthly score power, compared with counting made-up rows one by one."""

import random
from datetime import date, datetime

import pytest

from creditflow.operators.scores import score_power_by_month
from creditflow.operators.stores import clean_name, store_directory

TRAINING = "update_timestamp timestamp, bvs_score long, conventional_score double, target_approved long"


def test_stores_get_the_name_that_most_rows_use(spark):
    composed, split = "São João", "São João"
    rows = (
        [("1", composed, "SP")] * 2 + [("1", split + " ", "sp")] + [("1", "SÃO JOÃO", None)] + [("1", "Rio", "RJ")] * 3
        + [("2", "b", " "), ("2", "A", ""), ("2", "a", None)] + [("3", "b", "Y"), ("3", "a", "x")]
        + [("4", None, None), (None, "a", "b"), (" 4", "　", " ")]
    )
    got = store_directory(spark.createDataFrame(rows, "store_id string, store_city string, store_state string")).collect()
    assert sorted(map(tuple, got)) == [
        (" 4", None, None, 1),
        ("1", composed, "RJ", 7),
        ("2", "A", None, 3),
        ("3", "a", "x", 2),
        ("4", None, None, 1),
    ]


def test_equal_names_have_one_folded_form():
    assert clean_name(" Évora ")[1] == clean_name("éVORA ")[1] == "évora"
    assert clean_name("\t") == clean_name(None) == (None, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_score_power_equals_comparing_all_pairs(spark, seed):
    chance = random.Random(seed)
    rows = [
        (
            chance.choice([None, datetime(2026, 1, 31, 23, 59), datetime(2026, 2, 1), datetime(2026, 2, 9)]),
            chance.choice([None, 2**60, 2**60 + 1, -5, *range(0, 900, 90)]),
            chance.choice([None, float("nan"), float("inf"), -0.0, 0.0, 0.25, 0.5, 7.5, 800.125]),
            chance.choice([0, 1, 1]),
        )
        for _ in range(200)
    ] + [(datetime(2026, 3, 1), 5, None, 1)]
    expected = {}
    for month in [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]:
        for place, name in [(1, "bvs_score"), (2, "conventional_score")]:
            own = [(r[place], r[3]) for r in rows if r[0] and r[0].date().replace(day=1) == month]
            own = [(s, label) for s, label in own if s is not None and s == s]
            a, r = [s for s, label in own if label], [s for s, label in own if not label]
            auc = ks = None
            if a and r:
                auc = sum((x > y) + (x == y) / 2 for x in a for y in r) / len(a) / len(r)
                ks = max(abs(sum(x <= s for x in a) / len(a) - sum(x <= s for x in r) / len(r)) for s in a + r)
            if own:
                expected[month, name] = (len(a), len(r), auc and pytest.approx(auc), ks and pytest.approx(ks))
    got = score_power_by_month(spark.createDataFrame(rows, TRAINING)).collect()
    assert {(g.month, g.score_name): (g.approved, g.refused, g.auc, g.ks) for g in got} == expected
