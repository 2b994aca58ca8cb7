"""Parse raw strings into typed rows. Cleaning only filters and projects, so it never shuffles."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import MEASURE_CONDITIONS
from careratio.functions import cells
from careratio.functions.evaluation import evaluate_once
from careratio.functions.risk import translate
from careratio.functions.text import tidy_name
from careratio.schemas import NUMERIC_COLUMNS, RATIO


def parse_cells(
    raw: DataFrame,
    conditions: Mapping[str, str] = MEASURE_CONDITIONS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the twelve clean columns and pass `carry` through. Unparseable values become null."""
    numeric_exprs = {name: cells.number(name) for name in NUMERIC_COLUMNS}
    numeric_exprs[RATIO] = evaluate_once(numeric_exprs[RATIO])
    facility_name = F.when(
        ~cells.is_missing("facility_name"), tidy_name(F.col("facility_name"))
    )
    return raw.select(
        *carry,
        facility_name.alias("facility_name"),
        cells.parse_identifier("facility_id").alias("facility_id"),
        *(cells.text(name).alias(name) for name in ("state", "measure_name")),
        *(expr.alias(name) for name, expr in numeric_exprs.items()),
        *(cells.date(name).alias(name) for name in ("start_date", "end_date")),
        translate(cells.text("measure_name"), conditions).alias("condition_name"),
    )


def clean(
    raw: DataFrame,
    conditions: Mapping[str, str] = MEASURE_CONDITIONS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return typed rows that have a numeric ratio. The others had too few cases to be scored.

    Duplicates, invalid states and out-of-range ratios are kept for the quality checks to report.
    """
    candidates = raw.filter(cells.may_be_number(RATIO))
    return parse_cells(candidates, conditions, carry).filter(F.col(RATIO).isNotNull())


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that are missing from `df`."""
    return df.select(*(name for name in columns if name in df.columns))
