"""Helpers for building small test inputs and comparing results. All personal data in the tests is synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterdock.schema import MEMBER_FIELDS, RAW_SCHEMA, SERVING_SCHEMA
from rosterdock.sources.store import Transaction

HEADER = ",".join(MEMBER_FIELDS)
VALID_ROW = {
    "member_id": "501",
    "first_name": "Ada",
    "last_name": "Quill",
    "dob": "1984-07-23",
    "gender": "F",
    "phone": "(100) 555-0101",
    "email": "ada@mail.example",
    "zip5": "04101",
    "plan_id": "PLN1",
    "file_path": "/drop/acme_2026-03-02_1.csv",
}
STORED_ROW = {
    "member_id": 501,
    "first_name": "Ada",
    "last_name": "Quill",
    "dob": date(1984, 7, 23),
    "gender": "FEMALE",
    "phone": "1005550101",
    "email": "ada@mail.example",
    "zip5": 4101,
    "plan_id": "PLN1",
    "file_name": "acme_2026-03-02_1.csv",
    "client_id": "acme",
    "creation_date": date(2026, 3, 2),
    "ingestion_time": datetime(2026, 3, 2, 6, tzinfo=UTC),
}


def make_df(spark, ddl, rows):
    """Create a single-partition DataFrame from tuples."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def raw_rows(spark, *differences, extra=""):
    """Build one raw row per dict of overrides to ``VALID_ROW``. ``extra`` is the DDL for any additional columns."""
    rows = [tuple({**VALID_ROW, **overrides}.values()) for overrides in differences]
    return make_df(
        spark, f"{RAW_SCHEMA}, file_path string{extra and ', '}{extra}", rows
    )


def stored_rows(spark, *differences, extra=""):
    """Build one serving table row per dict of overrides to ``STORED_ROW``. See ``raw_rows``."""
    rows = [tuple({**STORED_ROW, **overrides}.values()) for overrides in differences]
    return make_df(spark, f"{SERVING_SCHEMA}{extra and ', '}{extra}", rows)


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return an input-to-result mapping."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(df["value"])).collect())


def csv_text(*differences):
    """Build CSV text with the standard header and one line per dict of overrides to ``VALID_ROW``."""
    rows = [{**VALID_ROW, **overrides} for overrides in differences]
    return (
        "\n".join(
            [
                HEADER,
                *(
                    ",".join(row[field] or "" for field in MEMBER_FIELDS)
                    for row in rows
                ),
            ]
        )
        + "\n"
    )


def row_multiset(result):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [tuple(cell) if isinstance(cell, list) else cell for cell in c.to_pylist()]
        for c in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def values(df, *columns):
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = sorted(
        row_multiset(df.select(*columns)).elements(),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch, table_name):
    """Return a list that collects the optimized logical plan, as text, of each subsequent write to the table."""
    plans, original_write = [], Transaction._write

    def write_spy(transaction, name, df, *args):
        if name == table_name:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(transaction, name, df, *args)

    monkeypatch.setattr(Transaction, "_write", write_spy)
    return plans


def with_read_counter(df, accumulator):
    """Wrap a DataFrame so that the accumulator is incremented each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def read_stored_text(folder):
    """Concatenate the contents of all files under a directory into one string, decoding any Parquet files."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return "".join(
        (
            str(pq.ParquetFile(path).read().to_pydict())
            if path.suffix == ".parquet"
            else path.read_text("latin-1")
        )
        for path in files
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
