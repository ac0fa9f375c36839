import pytest

from biograph.feeds.readers import RawFeedReader
from tests.support.compare import settings
from tests.support.costs import measured

GENES = range(5_000)


@pytest.fixture
def read_feed(spark, tmp_path):
    header = "#tax_id\tGeneID\tprotein_accession.version\n"
    lines = "".join(f"9606\t{gene}\tXP_{gene}\n" for gene in GENES)
    (tmp_path / "entrez").mkdir()
    (tmp_path / "entrez/gene2accession").write_text(header + lines)

    def read_and_verify():
        records = RawFeedReader(spark, str(tmp_path)).records("gene2accession")
        actual = records.select(
            "line_no", "gene_id", "protein_accession_version"
        ).collect()
        assert sorted(actual) == [(gene + 2, gene, f"XP_{gene}") for gene in GENES]

    return read_and_verify


def test_lines_are_not_shuffled_by_file(spark, read_feed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        read_feed()
    assert metrics["rows"] < 100


def test_file_metadata_uses_little_storage_memory(spark, read_feed):
    memory_manager = spark.sparkContext._jsc.sc().env().memoryManager()
    used_before = memory_manager.storageMemoryUsed()
    read_feed()
    assert memory_manager.storageMemoryUsed() - used_before < 32 << 20
