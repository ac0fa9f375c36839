from biograph.network import loops
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, get_executed_plan
from tests.support.costs import stored


def test_nodes_are_not_broadcast_in_any_iteration(spark, monkeypatch):
    plans = []
    original_materialize = loops.materialize
    original_advance = loops.advance

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        loops, "materialize", lambda df: original_materialize(record_plan(df))
    )
    monkeypatch.setattr(
        loops,
        "advance",
        lambda previous_df, df: original_advance(previous_df, record_plan(df)),
    )
    arcs = {(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 6)}
    assert_rows_equal(
        record_plan(loops.find_strongly_connected_components(stored(spark, arcs))),
        brute_force.strong_component_rows(arcs),
    )
    assert "Broadcast" not in "".join(plans)
