from reelwright.operators import title_search
from reelwright.operators.assignment import assign_one_to_one
from tests.support import values
from tests.test_title_joins import make_entries_df, make_queries_df


def test_assignment_calls_containment_join_once(spark, monkeypatch):
    calls = []
    original_join = title_search.containment_join
    monkeypatch.setattr(
        title_search,
        "containment_join",
        lambda *args: calls.append(1) or original_join(*args),
    )
    queries_df = make_queries_df(spark, ["night", "night 2", "night 3"])
    assigned_df = assign_one_to_one(
        queries_df, make_entries_df(spark, {"tt1": "night", "tt2": "last night 2"})
    )
    assert values(assigned_df, "query_key", "match_id") == [
        ("night", "tt1"),
        ("night 2", "tt2"),
        ("night 3", None),
    ]
    assert len(calls) == 1
