"""Command-line interface. Each job command starts a Spark session, runs one job and prints the resulting DataFrame."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.harvest import queries as harvest_queries
from marketlens.harvest.payload_files import convert_payload_files, read_payload_folder
from marketlens.harvest.reviews import to_external_reviews, read_harvest
from marketlens.models import queries as model_queries
from marketlens.models import scoring
from marketlens.models.monitoring import monitor_model
from marketlens.models.sentiment_model import SentimentModel
from marketlens.plans import queries as report_queries
from marketlens.plans.analysis import write_analysis_reports
from marketlens.plans.dashboard import refresh_dashboard
from marketlens.plans.facts import Facts
from marketlens.plans.labels import LABEL_SCHEMA
from marketlens.plans.sentiment import ScoredReviews, sentiment_benchmark
from marketlens.profiling import queries as profiling_queries
from marketlens.runtime import create_local_df
from marketlens.session import build_session
from marketlens.sources.csv_files import CsvFormat, ingest_csv, read_csv
from marketlens.sources.database import Database
from marketlens.sources.json_files import read_state_features
from marketlens.sources.parquet_files import store_table, write_table
from marketlens.sources.review_files import (
    combine_review_files,
    read_manifest_reviews,
    read_review_files,
)
from marketlens.sources.schemas import MARKET_ORDERS, TABLE_SPECS
from marketlens.sources.tables import Tables
from marketlens.streaming import jobs
from marketlens.streaming.connectors import read_table_streams
from marketlens.text import queries as text_queries
from marketlens.warehouse import queries as warehouse_queries
from marketlens.warehouse.load import Warehouse
from marketlens.warehouse.orders import upsert_orders, open_orders_table
from marketlens.warehouse.publish import publish_tables

QUERY_MODULES = (
    warehouse_queries,
    report_queries,
    profiling_queries,
    text_queries,
    model_queries,
    harvest_queries,
)

# Maps each streaming job to its class and its `start` arguments: source table names or CLI options.
STREAMS = {
    "order-load": (jobs.OrderLoad, ["market_orders"]),
    "daily-revenue": (jobs.DailyRevenue, ["order_items", "--data"]),
    "payment-totals": (jobs.PaymentTotals, ["payments"]),
    "order-scores": (jobs.OrderScores, ["market_orders", "order_reviews"]),
    "review-responses": (jobs.ReviewResponses, ["fetched_pages"]),
    "review-sentiment": (jobs.ReviewSentiment, ["order_reviews", "--model"]),
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that only require a directory of Parquet tables, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _load_database_config(config_path: str) -> Database:
    return Database(**json.loads(Path(config_path).read_text()))


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.csv:
        return Tables.from_csv(spark, args.csv)
    if args.database:
        return Tables.from_database(spark, _load_database_config(args.database))
    return Tables.from_parquet(spark, args.data)


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    query = get_query_registry()[args.name]
    params = dict(args.set)
    accepted_params = inspect.signature(query).parameters
    if unknown_params := params.keys() - accepted_params.keys():
        raise SystemExit(f"{args.name} has no parameter {min(unknown_params)}")
    if "output" in accepted_params:
        return query(spark, args.data, output=args.output, **params)
    result_df = query(spark, args.data, **params)
    return store_table(result_df, args.output) if args.output else result_df


def _setup_warehouse(spark: SparkSession, args: Namespace) -> None:
    Warehouse(spark, args.warehouse).create_tables()


def _load_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    raw_tables = Tables.from_csv(
        spark, args.csv, CsvFormat(multi_line=False if args.single_line else None)
    )
    return Warehouse(spark, args.warehouse).load(raw_tables, args.load_id)


def _ingest_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    return ingest_csv(
        spark,
        args.csv,
        TABLE_SPECS[args.table].schema,
        f"{args.data}/{args.table}.parquet",
    )


def _merge_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    export_df = read_csv(spark, args.csv, MARKET_ORDERS.schema)
    merged_df = upsert_orders(open_orders_table(spark, args.orders), export_df)
    if args.output:
        write_table(merged_df.drop("action"), args.output)
    return merged_df.groupBy("action").count()


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    return publish_tables(
        Tables.from_parquet(spark, args.data), _load_database_config(args.database)
    )


def _analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_analysis_reports(Facts(_tables(spark, args)), args.output)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    scored_reviews = (
        ScoredReviews.read(spark, args.scored_reviews) if args.scored_reviews else None
    )
    labels_df = (
        read_csv(spark, args.labels, StructType.fromDDL(LABEL_SCHEMA))
        if args.labels is not None
        else None
    )
    state_features = read_state_features(spark, args.states)
    return refresh_dashboard(
        Facts(_tables(spark, args)),
        state_features,
        args.output,
        scored_reviews,
        labels_df,
    )


def _combine_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    return combine_review_files(spark, args.folder, args.output)


def _import_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.manifest:
        return store_table(
            read_manifest_reviews(spark, args.folder, args.manifest), args.output
        )
    return store_table(read_review_files(spark, args.folder), args.output)


def _convert_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return convert_payload_files(read_payload_folder(spark, args.folder), args.output)


def _import_harvest(spark: SparkSession, args: Namespace) -> DataFrame:
    return store_table(
        to_external_reviews(read_harvest(spark, args.harvest)), args.output
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = Tables.from_parquet(spark, args.data)
    scored = scoring.score_own_and_external_reviews(
        SentimentModel.load(spark, args.model), tables, args.output
    )
    return sentiment_benchmark(Facts(tables), scored)


def _sentiment_share(spark: SparkSession, args: Namespace) -> DataFrame:
    model = SentimentModel.load(spark, args.model)
    return scoring.external_sentiment_share(
        model, Tables.from_parquet(spark, args.data)
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    reviews_df = Tables.from_parquet(spark, args.data).order_reviews
    return monitor_model(
        args.model,
        reviews_df,
        datetime.fromisoformat(args.since),
        args.log,
        datetime.now(),
    )


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    texts_df = create_local_df(spark, [(text,) for text in args.texts], "text string")
    return SentimentModel.load(spark, args.model).score(texts_df, "text")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job_class, input_names = STREAMS[args.job]
    options = {
        "--model": args.model,
        "--data": args.data and Tables.from_parquet(spark, args.data).market_orders,
    }
    if missing_options := [
        name for name in input_names if name in options and options[name] is None
    ]:
        raise SystemExit(f"stream {args.job} needs {missing_options[0]}")
    source_streams = read_table_streams(spark, args.arrivals, args.files_per_batch)
    job = job_class(spark, args.output, args.interval)
    job.start(
        *[
            options[name] if name in options else source_streams[name]
            for name in input_names
        ]
    ).awaitTermination()
    return job.table()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlens", description="Marketplace analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, description: str, **required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    data_help = "folder of <table>.parquet"
    csv_help = "folder of <table>.csv"
    database_help = (
        "local JSON file with the JDBC 'url' and 'options' such as user and password"
    )
    output_help = "where to write; an earlier output is replaced"
    warehouse_help = "folder of the warehouse"
    reviews_help = "folder of <category>.csv"
    model_help = "folder of a saved sentiment model"

    add_command("list", None, "list the queries that 'run' knows")
    run_parser = add_command("run", _run, "run one query", data=data_help)
    run_parser.add_argument("name", choices=get_query_registry(), metavar="QUERY")
    run_parser.add_argument("--output", help=output_help)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter",
    )

    add_command(
        "setup-warehouse",
        _setup_warehouse,
        "drop and recreate the warehouse tables",
        warehouse=warehouse_help,
    )
    load_parser = add_command(
        "load-warehouse",
        _load_warehouse,
        "check and append raw CSV files",
        csv=csv_help,
        warehouse=warehouse_help,
    )
    load_parser.add_argument(
        "--load-id", required=True, help="name of this load; use it again to resume"
    )
    load_parser.add_argument(
        "--single-line",
        action="store_true",
        help="skip the search for records that span lines",
    )
    ingest_parser = add_command(
        "ingest-csv",
        _ingest_csv,
        "convert one CSV to a typed table",
        csv="the CSV",
        data=data_help,
    )
    ingest_parser.add_argument("table", choices=TABLE_SPECS, metavar="TABLE")
    merge_parser = add_command(
        "merge-orders",
        _merge_orders,
        "merge an order export",
        csv="the export",
        orders="stored orders",
    )
    merge_parser.add_argument(
        "--output",
        help="where to write the merged orders as one plain table, for the reports",
    )
    add_command(
        "publish",
        _publish,
        "recreate the analysis tables in a database",
        data=data_help,
        database=database_help,
    )

    analysis_parser = add_command(
        "analysis", _analysis, "write all commerce reports", output=output_help
    )
    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "write the dashboard's tables",
        states="GeoJSON file",
        output=output_help,
    )
    dashboard_parser.add_argument(
        "--scored-reviews", help="output of 'score', for the sentiment panel"
    )
    dashboard_parser.add_argument(
        "--labels",
        nargs="*",
        help="label the categories, by any CSV files of category and label",
    )
    for report_parser in (analysis_parser, dashboard_parser):
        source_group = report_parser.add_mutually_exclusive_group(required=True)
        for option, help_text in {
            "--data": data_help,
            "--csv": csv_help,
            "--database": database_help,
        }.items():
            source_group.add_argument(option, help=help_text)

    add_command(
        "combine-reviews",
        _combine_reviews,
        "join competitor files into one",
        folder=reviews_help,
        output=output_help,
    )
    import_parser = add_command(
        "import-reviews",
        _import_reviews,
        "store competitor files",
        folder=reviews_help,
        output=output_help,
    )
    import_parser.add_argument(
        "--manifest", help="JSON object of the categories to read and their URLs"
    )
    payloads_help = "folder of <category>.json"
    add_command(
        "convert-payloads",
        _convert_payloads,
        "turn saved responses into CSV",
        folder=payloads_help,
        output=output_help,
    )
    add_command(
        "import-harvest",
        _import_harvest,
        "store a harvest for scoring",
        harvest="its folder",
        output=output_help,
    )
    add_command(
        "score",
        _score,
        "score own and competitor reviews",
        data=data_help,
        model=model_help,
        output=output_help,
    )
    add_command(
        "sentiment-share",
        _sentiment_share,
        "report the competitor's sentiment",
        data=data_help,
        model=model_help,
    )
    monitor_parser = add_command(
        "monitor",
        _monitor,
        "measure a saved model month by month",
        data=data_help,
        model=model_help,
    )
    monitor_parser.add_argument(
        "--since",
        required=True,
        help="the first day whose reviews the model has not seen",
    )
    monitor_parser.add_argument("--log", required=True, help="the CSV log to append to")
    classify_parser = add_command(
        "classify", _classify, "try a saved model on a few phrases", model=model_help
    )
    classify_parser.add_argument("texts", nargs="+", metavar="TEXT")

    stream_parser = add_command(
        "stream",
        _stream,
        "run a streaming job",
        arrivals="folder of <table>.parquet folders to watch",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder of the job's tables and checkpoint; reuse it to resume",
    )
    stream_parser.add_argument(
        "--interval",
        help="time between batches, like '1 minute'; by default stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take into one batch"
    )
    stream_parser.add_argument(
        "--data", help="folder with the fixed market_orders.parquet, for daily-revenue"
    )
    stream_parser.add_argument("--model", help=f"{model_help}, for review-sentiment")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, reusing the `spark` session if one is provided."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            _, _, *params = inspect.signature(query).parameters
            print(f"{name}({', '.join(params)}): {inspect.getdoc(query)}")
        return
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("marketlens").setLevel(logging.INFO)
        spark = build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        )
    result_df = args.run(spark, args)
    if result_df is not None:
        result_df.show(args.rows, truncate=60)
