"""Groups of linked ids, with a long chain and a very large group."""

from creditflow.operators.identities import connected_groups, linked_identity_groups

EVENTS = "document string, borrower_cpf string, borrower_id string, evaluation_id string"


def groups(spark, events):
    rows = linked_identity_groups(spark.createDataFrame(events, EVENTS)).collect()
    return {f"{r['id_type']}:{r['id_value']}": (r["group_id"], r["group_size"], r["evaluations"]) for r in rows}


def test_chains_and_large_groups_are_found_whole(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(700)]
    star = [("hub", f"s{i:04}") for i in range(3000)]
    pairs = [(f"p{i}", f"q{i}") for i in range(50)] + [("alone", "alone")]
    found = connected_groups(spark.createDataFrame(chain + star + pairs + star[:9], "a string, b string")).collect()
    members = {}
    for r in found:
        members.setdefault(r["root"], set()).add(r["node"])
    assert len(found) == 701 + 3001 + 100
    assert sorted(map(len, members.values())) == [2] * 50 + [701, 3001]
    assert {n for link in chain for n in link} in members.values()


def test_ids_are_compared_by_digits_and_joined_over_events(spark):
    found = groups(spark, [
        ("111.222", "111222", "B1", "e1"),
        ("333", None, "B1", "e2"),
        ("333", "", "b1", None),
        ("333", "", "b1", "e2"),
        ("no digits", None, "x:y", "e3"),
        (None, None, None, "e4"),
    ])  # made-up ids
    joined = ("borrower:B1", 4, 2)
    assert found == {
        "taxpayer:111222": joined, "taxpayer:333": joined, "borrower:B1": joined, "borrower:b1": joined,
        "borrower:x:y": ("borrower:x:y", 1, 1),
    }


def test_ids_without_links_or_evaluations(spark):
    assert groups(spark, [("5", None, None, None)]) == {"taxpayer:5": ("taxpayer:5", 1, 0)}
    assert groups(spark, []) == {}
