from biograph.learning import classifiers
from tests.support.compare import assert_rows_equal, settings
from tests.support.costs import measured

NUM_TEXTS = 3_000


def test_avoids_shuffling_common_words_and_still_uses_rare_words(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_COMMON_WORDS", 50, raising=False)
    monkeypatch.setattr(classifiers, "_TEXT_BYTES_PER_TASK", 30_000, raising=False)
    common_words = " ".join(f"w{i}" for i in range(40))
    texts = spark.range(NUM_TEXTS).selectExpr(
        f"'{common_words} n' || id AS text", "string(id % 2) AS label"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        actual = classifiers.classify_texts(texts, texts, "text", "label").drop("text")
        assert_rows_equal(actual, [("0", "0"), ("1", "1")] * (NUM_TEXTS // 2))
    assert metrics["rows"] < 20 * NUM_TEXTS
