"""Read and write relational database tables over JDBC."""

import contextlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.runtime import is_local_mode, create_local_df

# This evenly distributed partition column is added on write, so parallel reads stay balanced regardless of key skew.
SLICE_COLUMN = "read_slice"
N_SLICES = 1024


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` holds Spark's JDBC options, such as user and password.

    Set `floats_as_text` for databases without NaN or infinity: floats are written as strings and cast back on read.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 8
    floats_as_text: bool = False

    def recreate(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Drop `table` if it exists and create it empty."""
        self._write(table, create_local_df(spark, [], schema), "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`, using one transaction per connection."""
        self._write(table, df, "append")

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Overwrite `table` with exactly the rows of `df`.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates. The row count
        is therefore verified after the write, and the whole load is retried on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        count_options = self._settings(f"(SELECT COUNT(*) AS n FROM {table}) counted")
        for _ in range(max_attempts):
            self.recreate(spark, table, df.schema)
            self.append(table, df)
            if (
                spark.read.format("jdbc").load(**count_options).first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written to it"
        )

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a full table and cast it to `schema`, using a partitioned read if the table has `SLICE_COLUMN`."""
        reader = spark.read.format("jdbc").options(
            **self._settings(table), preferTimestampNTZ=True
        )
        df = reader.load()
        if SLICE_COLUMN in df.columns:
            df = reader.load(
                partitionColumn=SLICE_COLUMN, lowerBound=0, upperBound=N_SLICES
            )
        missing_columns = {
            name: F.lit(None) for name in schema.names if name not in df.columns
        }
        return df.withColumns(missing_columns).select(
            *[F.col(column.name).cast(column.dataType) for column in schema]
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        if self.floats_as_text:
            float_columns = [
                name for name, dtype in df.dtypes if dtype in ("float", "double")
            ]
            df = df.withColumns(
                {name: F.col(name).cast("string") for name in float_columns}
            )
        output_df = df.withColumn(
            SLICE_COLUMN, (F.monotonically_increasing_id() % N_SLICES).cast("int")
        )
        output_df.write.format("jdbc").options(**self._settings(table)).mode(
            mode
        ).save()

    def _settings(self, table: str) -> dict[str, object]:
        defaults = {
            "numPartitions": self.connections_per_table,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}


@contextlib.contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trial runs. It opens no port, so it only works in local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass the settings of a shared one"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        # Derby cannot compare CLOB values, and concurrent inserts into the same table block each other.
        yield Database(
            url,
            {"pushDownPredicate": "false"},
            connections_per_table=4,
            floats_as_text=True,
        )
    finally:
        # Derby reports a successful drop by raising an error.
        with contextlib.suppress(Py4JJavaError):
            connect(f"{url};drop=true")
