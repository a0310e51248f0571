"""The command line of the training-data operators. Each command reads one Parquet table and writes a new one."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.backoff_scores import score_documents
from marketlens.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from marketlens.llm.chat_format import format_conversations
from marketlens.llm.contamination import find_benchmark_items
from marketlens.llm.languages import identify_languages, learn_profiles
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.quality import judge_quality
from marketlens.llm.repeated_passages import remove_repeated_passages
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.warc import WebArchive
from marketlens.session import build_session
from marketlens.sources.files import escape_glob

# Command name -> (operator, help text, CLI options that supply the operator's extra arguments).
COMMANDS: dict[str, tuple[Callable[..., DataFrame], str, Sequence[str]]] = {
    "score": (
        score_documents,
        "score documents with an n-gram model of the others",
        [],
    ),
    "cut-passages": (
        remove_repeated_passages,
        "cut passages that an earlier document has",
        [],
    ),
    "near-duplicates": (near_duplicate_classes, "group exact and near copies", []),
    "format-chats": (format_conversations, "write conversations with a loss mask", []),
    "learn-languages": (
        learn_profiles,
        "learn language profiles from labelled documents",
        [],
    ),
    "identify-languages": (
        identify_languages,
        "name each document's language",
        ["profiles"],
    ),
    "find-benchmark": (
        find_benchmark_items,
        "find benchmark items inside documents",
        ["items"],
    ),
    "quality": (judge_quality, "judge documents by the quality rules", []),
    "judge-urls": (
        judge_urls,
        "allow or block pages by their URL",
        ["rules", "domains"],
    ),
    "encode": (encode_documents, "turn texts into token ids", ["tokenizer"]),
    "decode": (decode_documents, "turn token ids into texts", ["tokenizer"]),
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(escape_glob(path))


def _run_operator(spark: SparkSession, args: Namespace) -> DataFrame:
    operator, _, options = COMMANDS[args.command]
    readers = {"tokenizer": BpeTokenizer.from_file}
    inputs = [
        readers.get(option, spark.read.parquet)(getattr(args, option))
        for option in ("input", *options)
    ]
    return _write_and_reload(operator(*inputs), args.output)


def _write_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return WebArchive.write(spark.read.parquet(args.input), args.output).index()


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return _write_and_reload(
        WebArchive(spark, args.input).read(args.where), args.output
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, using the `spark` session if one is given."""
    parser = argparse.ArgumentParser(
        prog="python -m marketlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, help_text: str, options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=run)
        for option in ("input", *options, "output"):
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    for name, (_, help_text, options) in COMMANDS.items():
        add_command(name, _run_operator, help_text, options)
    add_command("write-archive", _write_archive, "write pages to a new web archive")
    read_parser = add_command(
        "read-archive", _read_archive, "read pages from a web archive"
    )
    read_parser.add_argument(
        "--where", default="true", help="a SQL condition on the archive's index"
    )

    args = parser.parse_args(argv)
    args.run(spark or build_session(), args).show(truncate=60)


if __name__ == "__main__":
    main()
