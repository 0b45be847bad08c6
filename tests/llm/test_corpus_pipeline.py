"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, copies string, copy string, n_hit string"


def prose(seed, words=90):
    chance = random.Random(seed)
    return " ".join(chance.choice("alpha beta gamma delta river stone cloud light walk green".split()) + str(chance.randrange(60)) for _ in range(words)) + "."


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "k", "w", "c", "d", "h") for i, t, s in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    items = spark.createDataFrame([("b1", "which of these nine planets is known to have the most moons")], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def run(spark, stage, rows, folder=None):
    docs = documents(spark, rows)
    result = stage(spark, docs, folder)
    assert set(docs.columns) == set(result.columns) and stage(spark, docs.limit(0), folder).count() == 0
    found = result.collect()
    assert all((r["kept"], r["n_words"], r["copies"], r["n_hit"], r["lang"]) == ("k", "w", "c", "h", "en") for r in found)
    assert stage is cp.mix or all(r["n_chars"] == len(r["text"] or "") and r["copy"] == "d" for r in found)
    return found


def kept(found):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"]) for r in found)


def test_clean_lines(spark):
    good, menu = prose(1), "Home | About | News | Contact | Help"
    rows = [(1, f"{good}\n{menu}", "a"), (1, prose(2), "a"), (2, menu * 20, "a"), (3, None, None), (4, "", "a"), (None, good, "a"), (5, good, "b"), (5, good, "b")]
    assert kept(run(spark, cp.clean_lines, rows)) == sorted([(1, good), (1, prose(2)), (-1, good), (5, good), (5, good)])


def test_remove_shared_lines(spark):
    line = "This long line stands in every one of these documents."
    rows = [(i, f"{i}\n{line}", "a") for i in range(6)] + [(9, None, None), (9, "x", "a"), (9, "x", "a")]
    assert kept(run(spark, cp.remove_shared_lines, rows)) == [(i, str(i)) for i in range(5)] + [(5, f"5\n{line}"), (9, ""), (9, "x"), (9, "x")]


def test_remove_near_duplicates(spark):
    one, two = prose(3, 400), prose(4, 400)
    rows = [(4, one, "a"), (2, one.upper(), "b"), (7, two, None), (7, two, None), (8, None, "a"), (9, "", "a")]
    assert kept(run(spark, cp.remove_near_duplicates, rows)) == [(2, one.upper()), (7, two), (8, None)]


def test_remove_contaminated(spark, folder):
    leak = "Quiz: which of these nine planets is known to have the most moons? " + prose(5)
    rows = [(1, leak, "a"), (1, prose(5), "a"), (2, None, None), (3, "", "a"), (4, prose(6), "a"), (4, prose(6), "a")]
    expected = [(1, prose(5)), (2, None), (3, ""), (4, prose(6)), (4, prose(6))]
    assert kept(run(spark, cp.remove_contaminated, rows, folder)) == expected


def test_mix_draws_rows_that_share_an_id_one_by_one(spark):
    rows = [(i // 2, prose(i, 10), "ab"[i % 2]) for i in range(200)] + [(500, None, None)]
    found = run(spark, cp.mix, rows)
    counts = {}
    for r in found:
        counts.setdefault((r["doc_id"], r["text"]), []).append(int(r["copy"]))
    assert all(sorted(c) == list(range(1, len(c) + 1)) and len(c) <= 3 for c in counts.values())
    # Weights 5 and 2 over sources of equal size.
    words = {s: sum(r["source"] == s for r in found) for s in "ab"}
    assert abs(words["a"] - 200 * 5 / 7) <= 2 and abs(words["b"] - 200 * 2 / 7) <= 2
