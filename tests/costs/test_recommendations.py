from biograph.learning import recommenders
from tests.support.compare import collect_rows
from tests.support.costs import stored


def test_intermediate_scores_have_one_row_per_user_and_item_block(spark, monkeypatch):
    score_dfs = []
    original_leading_scores = recommenders._leading_scores
    monkeypatch.setattr(
        recommenders,
        "_leading_scores",
        lambda *args: score_dfs.append(original_leading_scores(*args)) or score_dfs[-1],
    )
    interactions = stored(
        spark, [(user, user % 20) for user in range(30)], "user int, item int"
    )
    actual = sorted(
        collect_rows(
            recommenders.recommend_items(interactions, 12, factors=4, block_rows=10)
        )
    )
    assert [row[:2] for row in actual] == [
        (user, rank) for user in range(30) for rank in range(1, 13)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert score_dfs[0].count() == 2 * 30
