import gzip
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from marketlens.runtime import create_local_df
from marketlens.sources.compact_csv import InferredType, read_compact_csv
from marketlens.sources.csv_files import (
    CsvFormat,
    ingest_csv,
    read_csv,
    materialize_csv,
    write_csv,
)
from marketlens.sources.database import Database, embedded_database
from marketlens.sources.json_files import read_state_features
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.review_files import (
    combine_review_files,
    read_manifest_reviews,
    read_review_files,
)
from marketlens.sources.tables import Tables
from tests.support import EDGE_CASE_STRINGS, assert_same_rows, settings

TEXT_ROWS_SCHEMA = (
    StructType().add("first", "string").add("number", "integer").add("last", "string")
)


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        *"a \"\\\r\n,\t#'\0\N{BYTE ORDER MARK}\x85\N{LINE SEPARATOR}é",
        "\r\n",
        '""',
        "null",
    ]
    texts = (
        [None] * 300
        + EDGE_CASE_STRINGS
        + ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3000)]
    )
    return [(text, index, rng.choice(texts)) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]


def test_materialize_csv_round_trips_and_overwrites_previous_output(
    spark, tmp_path, awkward_rows
):
    path = str(tmp_path / "out [1]")
    materialize_csv(
        create_local_df(spark, [("earlier", 0, "run")], TEXT_ROWS_SCHEMA), path
    )
    assert_same_rows(
        materialize_csv(create_local_df(spark, awkward_rows, TEXT_ROWS_SCHEMA), path),
        awkward_rows,
    )


def test_materialize_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            materialize_csv(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_csv_preserves_values_from_external_file_with_bom(
    spark, tmp_path, awkward_rows, line_end
):
    def quote_field(value) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = [
        ",".join(map(quote_field, row)) + line_end
        for row in [TEXT_ROWS_SCHEMA.names, *awkward_rows]
    ]
    (tmp_path / "raw.csv").write_bytes("".join(lines).encode("utf-8-sig"))
    assert_same_rows(
        ingest_csv(spark, f"{tmp_path}/raw.csv", TEXT_ROWS_SCHEMA, f"{tmp_path}/typed"),
        awkward_rows,
    )


def test_read_csv_supports_custom_delimiter_encoding_and_compression(spark, tmp_path):
    (tmp_path / "raw.csv.gz").write_bytes(
        gzip.compress("number;extra;first\n1;x;ação\n".encode("latin-1"))
    )
    for multi_line in (True, False, None):
        df = read_csv(
            spark,
            f"{tmp_path}/raw.csv.gz",
            TEXT_ROWS_SCHEMA,
            CsvFormat(";", "ISO-8859-1", multi_line),
        )
        assert_same_rows(df, [("ação", 1, None)])


def test_read_csv_splits_files_unless_records_are_multiline(
    spark, tmp_path, awkward_rows
):
    single_line_rows = [row for row in awkward_rows if "\n" not in f"{row[0]}{row[2]}"]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for name, rows, is_split in [
            ("single", single_line_rows, True),
            ("spanning", awkward_rows, False),
        ]:
            write_csv(
                create_local_df(spark, rows, TEXT_ROWS_SCHEMA).coalesce(1),
                f"{tmp_path}/{name}",
            )
            df = read_csv(spark, f"{tmp_path}/{name}", TEXT_ROWS_SCHEMA)
            assert (df.rdd.getNumPartitions() > 1) == is_split
            assert_same_rows(df, rows)


def test_read_csv_handles_very_long_header(spark, tmp_path):
    columns = [f"{'é' * 40} {index}" for index in range(2000)]
    (tmp_path / "wide.csv").write_text(
        f"{','.join(columns)}\n{','.join(map(str, range(2000)))}\n"
    )
    assert_same_rows(
        read_csv(
            spark, f"{tmp_path}/wide.csv", StructType().add(columns[-1], "integer")
        ),
        [(1999,)],
    )


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("first,number,last\na,many,b\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/raw.csv", TEXT_ROWS_SCHEMA).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_requires_matching_headers_across_part_files(
    spark, tmp_path, multi_line
):
    (tmp_path / "part-0.csv").write_text(
        "first,number,last\na,1,b\n", encoding="utf-8-sig"
    )
    assert_same_rows(
        read_csv(
            spark, str(tmp_path), TEXT_ROWS_SCHEMA, CsvFormat(multi_line=multi_line)
        ).select("first"),
        ["a"],
    )
    (tmp_path / "part-1.csv").write_text("last,number,first\nb,1,a\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), TEXT_ROWS_SCHEMA, CsvFormat(multi_line=multi_line)
        ).collect()


def test_read_compact_csv_infers_narrowest_types_that_fit_all_values(spark, tmp_path):
    header = " Small Int ,PRICE,Grows,turns real,turns text,huge,late,Hex Id"
    lines = [
        header,
        *["1,2.50,3,4,5,6.5,,12e4f"] * 60,
        "7,8,3000000000,0.1,5d,1e300,16777217,77",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    df = read_compact_csv(spark, f"{tmp_path}/raw.csv")
    assert df.columns == [
        "small_int",
        "price",
        "grows",
        "turns_real",
        "turns_text",
        "huge",
        "late",
        "hex_id",
    ]
    assert [
        dtype for _, dtype in df.dtypes
    ] == "int float bigint double string double int string".split()
    assert tuple(df.collect()[-1]) == (
        7,
        8.0,
        3_000_000_000,
        0.1,
        "5d",
        1e300,
        16_777_217,
        "77",
    )
    assert read_compact_csv(
        spark, f"{tmp_path}/raw.csv", ["price", "small_int"]
    ).columns == ["price", "small_int"]


def test_read_compact_csv_applies_default_types_only_to_all_null_columns(
    spark, tmp_path
):
    (tmp_path / "raw.csv").write_text("filled,empty,other\n1,,\n")
    df = read_compact_csv(
        spark,
        f"{tmp_path}/raw.csv",
        default_types={"filled": InferredType.FLOAT, "empty": InferredType.FLOAT},
    )
    assert df.dtypes == [("filled", "int"), ("empty", "float"), ("other", "string")]


def test_read_compact_csv_rejects_colliding_and_unknown_column_names(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("Unit Price,unit_price\n1,2\n")
    (tmp_path / "once.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="collide"):
        read_compact_csv(spark, f"{tmp_path}/twice.csv")
    with pytest.raises(ValueError, match="has no columns"):
        read_compact_csv(spark, f"{tmp_path}/once.csv", ["b"])


@pytest.fixture
def review_folder(tmp_path):
    folder = tmp_path / "harvest one.csv"
    (folder / "parts.csv").mkdir(parents=True)
    (folder / "parts.csv" / "part-0.csv").write_text(",score,comment\n0,2,a\n")
    (folder / "parts.csv" / "part-1.csv").write_text(",score,comment\n1,2,b\n")
    (folder / "café + 100% [x].csv").write_text(
        ',score,comment\n0,5,"two\nlines"\n3,1,""\n'
    )
    (folder / "reordered.csv").write_text("comment,score\nno index,4\n")
    (folder / "_outros é.csv").write_text(",score,comment\n0,3,looks hidden\n")
    (folder / "_parts.csv").mkdir()
    (folder / "_parts.csv" / "part-0.csv").write_text(
        ",score,comment\n0,3,so does this\n"
    )
    (folder / "nothing.csv").write_text("")
    (folder / "notes.txt").write_text("score,comment\n1,not a review\n")
    return folder


def test_review_files_resolve_columns_by_header_and_tag_rows_with_file_name(
    spark, tmp_path, review_folder
):
    expected = [
        ("parts", 0, 2, "a"),
        ("parts", 1, 2, "b"),
        ("café + 100% [x]", 0, 5, "two\nlines"),
        ("café + 100% [x]", 3, 1, ""),
        ("reordered", None, 4, "no index"),
        ("_outros é", 0, 3, "looks hidden"),
        ("_parts", 0, 3, "so does this"),
    ]
    assert_same_rows(read_review_files(spark, str(review_folder)), expected)
    assert_same_rows(
        combine_review_files(spark, str(review_folder), f"{tmp_path}/all"),
        [row[1:] for row in expected],
    )


def test_read_manifest_reviews_reads_only_listed_files_and_fails_on_missing_file(
    spark, tmp_path, review_folder
):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"reordered": "https://shop.example/r"}, indent=2))
    reviews_df = read_manifest_reviews(spark, str(review_folder), str(manifest))
    assert_same_rows(
        reviews_df, [("reordered", "https://shop.example/r", 4, "no index")]
    )
    manifest.write_text(json.dumps({"absent": "https://shop.example/a"}))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_manifest_reviews(spark, str(review_folder), str(manifest))


def test_read_state_features_skips_geometries(spark, tmp_path):
    polygon = {"type": "Polygon", "coordinates": [[[0, 0], [0, 1.5], [1, 1], [0, 0]]]}
    features = [
        {
            "type": "Feature",
            "geometry": polygon,
            "properties": {"id": 7, "name": "x", "sigla": "AB"},
        }
    ]
    (tmp_path / "states.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    assert_same_rows(
        read_state_features(spark, f"{tmp_path}/states.geojson"), [("AB", 7)]
    )


def test_database_supports_append_recreate_and_parallel_read(spark, odd):
    reviews_df = Tables.from_parquet(spark, odd).order_reviews
    with embedded_database(spark) as database:
        database.recreate(spark, "order_reviews", reviews_df.schema)
        database.append("order_reviews", reviews_df)
        database.append("order_reviews", reviews_df)
        stored_df = Tables.from_database(spark, database).order_reviews
        assert stored_df.rdd.getNumPartitions() == database.connections_per_table
        assert_same_rows(stored_df, reviews_df.union(reviews_df))
        database.recreate(spark, "order_reviews", reviews_df.schema)
        assert database.read(spark, "order_reviews", reviews_df.schema).isEmpty()


def test_database_replace_restarts_when_task_retry_duplicates_rows(spark, monkeypatch):
    source_df = spark.range(10)
    original_append = Database.append
    append_counts = iter([2, 1])

    def flaky_append(database, table, df):
        for _ in range(next(append_counts)):
            original_append(database, table, df)

    monkeypatch.setattr(Database, "append", flaky_append)
    with embedded_database(spark) as database:
        database.replace("numbers", source_df)
        assert_same_rows(database.read(spark, "numbers", source_df.schema), source_df)


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, v string"),
        ["key"],
        compact_every=3,
    )
    rng, expected = random.Random(2), {}
    assert table.read().isEmpty()
    for version in range(8):
        changes = {
            key: rng.choice([None, f"v{version}"]) for key in rng.sample(range(12), 4)
        }
        table.upsert(create_local_df(spark, changes.items(), table.schema))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=2",
        "version=5",
    ]


def test_keyed_table_skips_compaction_for_small_upserts(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, v string"),
        ["key"],
        compact_every=1,
    )
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS v")
    )
    table.upsert(create_local_df(spark, [(7, "changed")], table.schema))
    assert not (tmp_path / "snapshots").exists()
    assert (
        table.read().count() == 20_000
        and table.read().where("key = 7").first().v == "changed"
    )


def test_keyed_table_ignores_uncommitted_version_and_overwrites_replayed_version(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("key int, v string"), ["key"]
    )
    table.upsert(create_local_df(spark, [(1, "kept")], table.schema))
    uncommitted_df = create_local_df(spark, [(1, "lost"), (2, "lost")], table.schema)
    uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/changes/version=1")
    assert_same_rows(table.read(), [(1, "kept")])
    for _ in range(2):
        table.upsert(create_local_df(spark, [(3, "new")], table.schema), version=1)
    assert_same_rows(table.read(), [(1, "kept"), (3, "new")])
