from marketlens.llm.__main__ import main
from tests.support import get_sample_data_dir


def test_commands_can_be_chained(spark, tmp_path, capsys):
    data_dir = get_sample_data_dir("sf0.001")
    for command in [
        f"learn-languages --input {data_dir}/documents.parquet --output {tmp_path}/profiles",
        f"identify-languages --input {data_dir}/documents.parquet --profiles {tmp_path}/profiles --output {tmp_path}/named",
        f"write-archive --input {data_dir}/pages.parquet --output {tmp_path}/archive",
        f"read-archive --input {tmp_path}/archive --where page_id<3 --output {tmp_path}/pages",
    ]:
        main(command.split(), spark)
    assert "lang_pred" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/pages").count() == 3
