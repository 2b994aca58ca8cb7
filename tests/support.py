"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
import re
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from careratio import config
from careratio.operators.sizing import BROADCAST_BYTES, TASK_BYTES
from careratio.schemas import EXPECTED, INPUT_TABLES, PREDICTED, RATIO, to_ddl

HEART_FAILURE = "READM-30-HF-HRRP"
PNEUMONIA = "READM-30-PN-HRRP"
HEART_ATTACK = "READM-30-AMI-HRRP"

# Settings under which a few hundred rows are too many to broadcast or to sort in one task.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    TASK_BYTES: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_NUMBER_PATTERN = re.compile(
    r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_SETTINGS_TABLES = {
    "state_codes": [
        {"state": code, "census_region": "First half" if code < "N" else "Second half"}
        for code in config.STATE_CODES
    ],
    "measure_codes": [
        {"measure_name": code, "condition_name": name}
        for code, name in config.MEASURE_CONDITIONS.items()
    ],
    "action_rules": [rule._asdict() for rule in reversed(config.ACTION_RULES)],
}


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text (the final adaptive plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def expected_number(cell):
    """Parse a cell in plain Python as a reference, returning a finite float or None."""
    is_number = (
        cell is not None
        and _NUMBER_PATTERN.fullmatch(cell)
        and math.isfinite(float(cell))
    )
    return float(cell) if is_number else None


def make_raw_row(
    facility="010001", ratio="1.0", measure=HEART_FAILURE, state="AL", **overrides
):
    """Build a synthetic raw row whose default values pass every validation check."""
    return {
        "facility_name": "EXAMPLE GENERAL",
        "facility_id": facility,
        "state": state,
        "measure_name": measure,
        "number_of_discharges": "100",
        "footnote": "1",
        RATIO: ratio,
        PREDICTED: "15.0",
        EXPECTED: "12.0",
        "number_of_readmissions": "15",
        "start_date": "07/01/2021",
        "end_date": "06/30/2024",
        **overrides,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema; missing fields are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in INPUT_TABLES[table_name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, rows, table_name="readmissions_raw"):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_TABLES[table_name])
    )


def write_data_dir(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are empty or hold the default settings."""
    for table_name in INPUT_TABLES:
        rows = tables.get(table_name, _SETTINGS_TABLES.get(table_name, ()))
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def run_sql(query, data_dir, **table_overrides):
    """Run a DuckDB query over a data directory, optionally overriding tables with lists of rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            if table_name in table_overrides:
                connection.register(
                    table_name,
                    make_arrow_table(table_name, table_overrides[table_name]),
                )
            else:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        return connection.sql(query).to_arrow_table()


def to_tuples(table):
    """Convert a DataFrame or Arrow table to a list of tuples, with timestamps as naive UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _row_sort_key(row):
    non_float_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return non_float_key, [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order.

    The tolerance for doubles allows for summation error but is far below any rounding step.
    """
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"


def assert_matches_sql(actual, query, data_dir):
    """Assert that a DataFrame or Arrow table has the same columns and rows as a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert_same_rows(to_tuples(actual), to_tuples(expected))
