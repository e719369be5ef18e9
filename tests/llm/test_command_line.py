from __future__ import annotations

import pytest

from tests.llm.corpora import write_corpus
from tests.support import values
from tiffin.llm.__main__ import main


def test_cli_applies_job_options_and_rejects_unknown_options(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tiffin.llm.__main__.build_session", lambda name: spark)
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(50)]
    )
    main(
        f"shard_manifest --data-dir {data_dir} --set shards=2 --output {tmp_path}/manifest".split()
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/manifest"), "shard")) == {0, 1}
    with pytest.raises(SystemExit):
        main(f"shard_manifest --data-dir {data_dir} --set racks=2".split())
