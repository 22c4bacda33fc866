"""Test running a corpus query from the command line."""

import pytest

from chunkyard.llm.__main__ import main
from tests.llm.corpora import make_corpus


def test_writes_query_output_and_rejects_unknown_query(spark, tmp_path):
    make_corpus(spark, [(1, "MIT License")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["license_scan", str(tmp_path), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().labels == "mit"
    with pytest.raises(SystemExit):
        main(["is_held_out", str(tmp_path), str(tmp_path / "other")])
