import json
import shutil

import pytest

from marketlens import cli
from marketlens.models.training import build_review_trainer
from marketlens.runtime import parallel_map
from marketlens.sources.csv_files import write_csv
from marketlens.sources.database import embedded_database
from marketlens.sources.schemas import CATEGORY_TRANSLATION, COMMERCE_TABLES
from marketlens.sources.tables import Tables
from tests.support import get_sample_data_dir


@pytest.fixture
def data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        cli.main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_lists_and_runs_queries_and_writes_output(spark, run, data, tmp_path):
    assert "record_day(month): The day of one month with most revenue." in run("list")
    assert "Nov-17" in run(
        f"run monthly_revenue --data {data} --output {tmp_path}/months"
    )
    assert not spark.read.parquet(f"{tmp_path}/months").isEmpty()
    assert "2018-03-" in run(f"run record_day --data {data} --set month=2018-03")
    run(f"run order_payment_matrix --data {data} --output {tmp_path}/payments")
    assert list(tmp_path.glob("payments/*.csv"))


def test_end_to_end_csv_to_warehouse_database_and_reports(spark, run, data, tmp_path):
    tables = Tables.from_parquet(spark, data)
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    specs = [*COMMERCE_TABLES, CATEGORY_TRANSLATION]
    parallel_map(
        spark,
        lambda spec: write_csv(tables[spec.name], f"{raw_dir}/{spec.name}.csv"),
        specs,
    )
    states_path = tmp_path / "states.geojson"
    states_path.write_text(json.dumps({"features": []}))

    run(f"setup-warehouse --warehouse {warehouse_dir}")
    assert "rows_rejected" in run(
        f"load-warehouse --csv {raw_dir} --warehouse {warehouse_dir} --load-id 2018-10-31"
    )
    run(
        f"ingest-csv category_translation --csv {raw_dir}/category_translation.csv --data {warehouse_dir}"
    )
    assert "growth_text" in run(
        f"dashboard --data {warehouse_dir} --states {states_path} --output {tmp_path}/d --labels"
    )
    assert "inserted" in run(
        f"merge-orders --csv {raw_dir}/market_orders.csv --orders {tmp_path}/orders"
    )

    with embedded_database(spark) as database:
        (tmp_path / "database.json").write_text(json.dumps(vars(database)))
        assert "n_distinct" in run(
            f"publish --data {warehouse_dir} --database {tmp_path}/database.json"
        )
        assert "worst_sellers" in run(
            f"analysis --database {tmp_path}/database.json --output {tmp_path}/a"
        )


def test_saved_model_scores_imported_reviews_without_training_data(
    spark, run, data, tmp_path
):
    model_path = tmp_path / "model"
    input_dir = tmp_path / "files"
    imported_dir = tmp_path / "imported"
    build_review_trainer(Tables.from_parquet(spark, data)).fit().save(
        spark, str(model_path)
    )
    input_dir.mkdir()
    # Synthetic review.
    (input_dir / "abajures.csv").write_text(",score,comment\n0,5,Gostei muito\n")

    assert "Gostei muito" in run(
        f"combine-reviews --folder {input_dir} --output {tmp_path}/combined"
    )
    run(
        f"import-reviews --folder {input_dir} --output {imported_dir}/external_reviews.parquet"
    )
    assert "abajures" in run(
        f"sentiment-share --data {imported_dir} --model {model_path}"
    )
    assert "201803" in run(
        f"monitor --data {data} --model {model_path} --since 2018-01-01 --log {tmp_path}/log"
    )
    (input_dir / "abajures.json").write_text('[{"reviews": [{"rating": 5}]}]')
    assert "abajures" in run(
        f"convert-payloads --folder {input_dir} --output {tmp_path}/converted"
    )
    assert "positive" in run(f"classify --model {model_path} Adorei!")
    assert "external_sentiment" in run(
        f"score --data {data} --model {model_path} --output {tmp_path}/scored"
    )


def test_stream_reports_missing_option_and_processes_backlog(run, data, tmp_path):
    (tmp_path / "order_items.parquet").mkdir()
    shutil.copyfile(
        f"{data}/order_items.parquet",
        tmp_path / "order_items.parquet" / "first.parquet",
    )
    command = f"stream daily-revenue --arrivals {tmp_path} --output {tmp_path}/days"
    with pytest.raises(SystemExit, match="needs --data"):
        run(command)
    assert "2018-" in run(f"{command} --data {data}")
