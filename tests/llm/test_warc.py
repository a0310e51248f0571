import datetime
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from marketlens.llm import queries
from marketlens.llm.warc import RangeReadConfig, WebArchive
from marketlens.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def generate_pages():
    """Generate pages with duplicate payloads near the revisit size threshold and text that mimics WARC headers."""
    rng = random.Random(13)
    shared_bodies = [
        "é" * 500,
        "x" * 999,
        generate_text(rng, 400),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40,
    ]
    bodies = (
        shared_bodies * 5
        + EDGE_CASE_TEXTS * 2
        + [generate_text(rng, 200) for _ in range(40)]
        + ["y" * 3_000_000]
    )
    urls = [
        None,
        "",
        "http://a.example/é b\r\nWARC-Type: revisit",
        "https://b.example/",
    ]
    return [
        (page_id, rng.choice(urls), body)
        for page_id, body in zip(rng.sample(range(-50, 500), 100), bodies)
    ]


def expected_pages(rows):
    for page_id, url, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            (
                other_id
                for other_id, _, body in rows
                if body == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != max_page_id
        yield page_id, url, "revisit" if is_revisit else "response", (
            max_page_id if is_revisit else None
        ), payload


def test_pages_round_trip_and_filtered_read_needs_only_matching_index_rows(
    spark, tmp_path
):
    rows = generate_pages()
    rows += [*rows[:20], (None, None, rows[0][2]), (None, None, "no id")]
    archive = WebArchive.write(
        with_conflicting_columns(make_pages_df(spark, rows), "payload", "key"),
        tmp_path.as_uri(),
        file_bytes=4000,
    )
    assert_same_rows(archive.read(), expected_pages(rows))
    revisits_df = WebArchive(spark, str(tmp_path)).read(
        "record_type = 'revisit'", RangeReadConfig(0, 3000)
    )
    assert_same_rows(
        revisits_df, [page for page in expected_pages(rows) if page[2] == "revisit"]
    )


def test_records_are_standard_gzip_members_at_indexed_offsets(spark, tmp_path):
    rows = [(1, "http://a.example/", "z" * 1000), (2, "http://b.example/", "z" * 1000)]
    warc_date = datetime.datetime(2024, 5, 6, tzinfo=datetime.UTC)
    records = {}
    for entry in (
        WebArchive.write(make_pages_df(spark, rows), str(tmp_path), warc_date)
        .index()
        .collect()
    ):
        data = (tmp_path / "records" / entry.file).read_bytes()
        records[entry.page_id] = (
            entry,
            gzip.decompress(data[entry.offset : entry.offset + entry.length]).decode(),
        )
    (_, revisit), (entry, response) = records[1], records[2]
    assert (entry.url, entry.payload_digest) == (
        "http://b.example/",
        hashlib.sha1(b"z" * 1000).hexdigest(),
    )
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith("z" * 1000 + "\r\n\r\n")
    assert (
        f"WARC-Refers-To: <{entry.record_id}>\r\n" in revisit and "zzz" not in revisit
    )
    assert "WARC-Date: 2024-05-06T00:00:00Z\r\n" in revisit


def test_coalesces_nearby_ranges_up_to_read_size_limit():
    ranges = [(0, 10), (10, 10), (25, 10), (100, 30), (130, 30), (160, 500)]
    reads = RangeReadConfig(gap_bytes=5, read_bytes=50).coalesce(
        {"offset": offset, "length": length} for offset, length in ranges
    )
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [100],
        [130],
        [160],
    ]


def test_ignores_orphan_files_refuses_overwrite_and_reports_corruption(spark, tmp_path):
    df = make_pages_df(spark, [(1, "http://a.example/", "hello")])
    archive = WebArchive.write(df, str(tmp_path))
    [warc_file] = Path(tmp_path, "records").iterdir()
    warc_file.with_name("part-of-a-lost-task.warc.gz").write_bytes(
        warc_file.read_bytes()
    )
    assert archive.read().count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        WebArchive.write(df, str(tmp_path))
    # Truncate the file to simulate corruption.
    warc_file.write_bytes(warc_file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="damaged record at byte 0"):
        archive.read().collect()


@pytest.mark.parametrize("n_pages", [0, 60])
def test_digests_are_computed_from_full_payloads(spark, tmp_path, n_pages):
    rows = generate_pages()[:n_pages]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for page_id, _, record_type, refers_to, payload in expected_pages(rows)
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
