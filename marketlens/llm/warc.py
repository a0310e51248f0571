"""Indexed WARC archives that support reading any subset of pages without a full scan."""

import datetime
import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.columns import ROW_BYTES, SLICE_BYTES, text_column
from marketlens.llm.task_files import to_absolute_location, new_file, open_file
from marketlens.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    Record,
    parse_record,
    build_response_record,
    build_revisit_record,
)
from marketlens.operators.joins import lookup_join
from marketlens.sources.files import escape_glob

INDEX_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload_digest string, payload_bytes long, "
    "file string, offset long, length long"
)
PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

_LOCATION_COLUMNS = ["file", "offset", "length"]
_ROWS_PER_CONVERSION = 256


@dataclass(frozen=True)
class RangeReadConfig:
    """Size limits for range reads.

    Records at most `gap_bytes` apart are coalesced into one read of up to `read_bytes`. `task_bytes` is the target
    data size per task.
    """

    gap_bytes: int = 64 << 10
    read_bytes: int = 8 << 20
    task_bytes: int = 64 << 20

    def coalesce(self, entries: Iterable[dict]) -> Iterator[list[dict]]:
        """Group one file's index entries, sorted by offset, into batches that each need a single range read."""
        batch, prev_end, requested_bytes = [], 0, 0
        for entry in entries:
            entry_end = entry["offset"] + entry["length"]
            # Many entries can reference the same record, so cap their total length as well as the byte range.
            size = (
                max(entry_end - batch[0]["offset"], requested_bytes + entry["length"])
                if batch
                else 0
            )
            if batch and (
                entry["offset"] - prev_end > self.gap_bytes or size > self.read_bytes
            ):
                yield batch
                batch, requested_bytes = [], 0
            batch.append(entry)
            prev_end = entry_end
            requested_bytes = requested_bytes + entry["length"]
        if batch:
            yield batch


@dataclass(frozen=True)
class WebArchive:
    """A directory with WARC files under `records` and a Parquet `index` with one row per record.

    The index is committed last and references only complete files, so orphaned output of failed tasks is never read.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime.datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
    ) -> Self:
        """Write one record per row of `page_id`, `url` and `html`. `folder` must not already contain an archive.

        The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least `min_revisit_bytes`
        are deduplicated: the page with the largest id, then the largest URL (nulls sort lowest), is stored as a
        response and the others as revisits of it. Duplicate rows produce identical records.

        Headers percent-encode spaces and control characters in URLs and use about:blank for a missing URL, while the
        index keeps the original value. Payloads are never truncated, other columns are ignored, and empty input
        produces an empty archive.
        """
        folder = to_absolute_location(folder)
        date = (
            (captured_at or datetime.datetime.now())
            .astimezone(datetime.UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        page = F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            text_column("url").alias("url"),
        )
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
        rows = pages.select(
            page.alias("page"),
            payload.alias("payload"),
            F.unhex(F.sha2(payload, 256)).alias("key"),
        )
        payload_groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "key"
        )
        with_original = lookup_join(
            rows, payload_groups.agg(F.max("page").alias("original")), "key"
        ).drop("key")

        write_files = partial(
            _write_warc_files,
            folder=f"{folder}/records",
            date=date,
            file_bytes=file_bytes,
        )
        _map_rows(with_original, write_files, INDEX_SCHEMA).write.mode(
            "errorifexists"
        ).parquet(f"{folder}/index")
        return cls(pages.sparkSession, folder)

    def index(self) -> DataFrame:
        """Return the index, which holds the URL, payload digest, file, offset and length of every record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob(f"{to_absolute_location(self.folder)}/index")
        )

    def read(
        self, where: Column | str = "true", reads: RangeReadConfig = RangeReadConfig()
    ) -> DataFrame:
        """Read the records whose index rows match `where`, as `PAGES_SCHEMA` rows. A corrupt record raises an error.

        A revisit is returned with the payload of the response it references, and `refers_to` is that page's id.
        Only index rows are shuffled, never payloads.
        """
        index = self.index()
        selected = index.where(where)
        n_bytes = (
            selected.agg(F.sum(F.greatest("payload_bytes", "length"))).first()[0] or 0
        )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_bytes / reads.task_bytes),
        )
        fetch = partial(
            _fetch_records,
            folder=f"{to_absolute_location(self.folder)}/records",
            reads=reads,
        )

        def partition_by_location(entries: DataFrame) -> DataFrame:
            # Including record_id spreads the revisits of one response across tasks, which avoids skew.
            partitioned = entries.repartitionByRange(
                n_tasks, "file", "offset", "record_id"
            )
            return partitioned.sortWithinPartitions("file", "offset")

        def read_references(entries: Iterator[dict]) -> Iterator[dict]:
            for entry, record in fetch(entries):
                yield entry | record._asdict()

        def read_pages(entries: Iterator[dict]) -> Iterator[dict]:
            for entry, record in fetch(entries):
                fields = (
                    {"refers_to": record.page_id}
                    if entry["record_type"] == REVISIT
                    else record._asdict()
                )
                yield entry | fields | {"payload": record.payload}

        is_response = F.col("record_type") == RESPONSE
        revisits = _map_rows(
            partition_by_location(selected.where(~is_response)),
            read_references,
            "page_id long, url string, record_id string, record_type string, refers_to_record string",
        )
        responses = index.where(is_response).groupBy(
            F.col("record_id").alias("refers_to_record")
        )
        locations = responses.agg(
            F.min(F.struct(*_LOCATION_COLUMNS)).alias("at")
        ).select("refers_to_record", "at.*")
        resolved = lookup_join(revisits, locations, "refers_to_record").drop(
            "refers_to_record"
        )
        entries_to_fetch = resolved.unionByName(
            selected.where(is_response).select(resolved.columns)
        )
        return _map_rows(
            partition_by_location(entries_to_fetch), read_pages, PAGES_SCHEMA
        )


def _write_warc_files(
    rows: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_row in rows:
        with new_file(folder, ".warc.gz") as (name, stream):
            offset = 0
            for row in chain([first_row], rows):
                payload, digest = (
                    row["payload"],
                    hashlib.sha1(row["payload"]).hexdigest(),
                )
                page = Capture(**row["page"], payload_digest=digest)
                original = Capture(
                    **(row["original"] or row["page"]), payload_digest=digest
                )
                if original == page:
                    record_type, record = RESPONSE, build_response_record(
                        page, payload, date
                    )
                else:
                    record_type, record = REVISIT, build_revisit_record(
                        page, original, len(payload), date
                    )
                stream.write(record)
                metadata = {
                    "record_id": page.record_id,
                    "record_type": record_type,
                    "payload_bytes": len(payload),
                }
                yield page._asdict() | metadata | {
                    "file": name,
                    "offset": offset,
                    "length": len(record),
                }
                offset += len(record)
                if offset >= file_bytes:
                    break


def _fetch_records(
    entries: Iterator[dict], folder: str, reads: RangeReadConfig
) -> Iterator[tuple[dict, Record]]:
    """Yield each index entry with its parsed record. Entries must be sorted by file and offset."""
    for name, file_entries in groupby(entries, itemgetter("file")):
        if name is None:
            raise ValueError(
                f"page {next(file_entries)['page_id']} revisits a record that is not in the index"
            )
        with open_file(f"{folder}/{name}") as file:
            for batch in reads.coalesce(file_entries):
                start = batch[0]["offset"]
                data = memoryview(
                    file.read_at(
                        batch[-1]["offset"] + batch[-1]["length"] - start, start
                    )
                )
                for (offset, length), record_entries in groupby(
                    batch, itemgetter("offset", "length")
                ):
                    try:
                        record = parse_record(
                            data[offset - start : offset - start + length]
                        )
                    except ValueError as error:
                        raise ValueError(
                            f"damaged record at byte {offset} of {name}: {error}"
                        ) from error
                    yield from ((entry, record) for entry in record_entries)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator function, keeping few payloads in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CONVERSION):
                yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            n_bytes += ROW_BYTES + len(row.get("payload") or b"")
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
