import pytest

from shelfscout.llm.__main__ import main


@pytest.mark.parametrize(
    ("command", "column"), [("quality", "kept"), ("shards", "slot")]
)
def test_command_writes_all_documents(
    spark, sample_dir, sample, tmp_path, command, column
):
    main([command, f"{sample_dir}/documents.parquet", f"{tmp_path}/out"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.dropna(subset=[column]).count() == len(sample("documents"))
