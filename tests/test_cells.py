"""Test cell parsing and text normalisation against plain Python, on fixed and random inputs."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careratio.functions import cells, display
from careratio.functions.text import strip, tidy_name
from careratio.sources.literals import create_local_dataframe
from tests.support import expected_number


def evaluate_expression(spark, expression, values, dtype="string"):
    """Map each input value to the expression's result. The shuffle forces Spark to use codegen."""
    df = create_local_dataframe(spark, zip(values), {"cell": dtype}).repartition(2)
    return dict(df.select("cell", expression).collect())


def generate_random_strings(tokens, num_samples=20_000, longest=6):
    rng = random.Random(3)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, longest)))
        for _ in range(num_samples)
    }


def expected_id(cell):
    if expected_number(cell) is None:
        return None
    value = Decimal(cell)
    return (
        int(value)
        if -(2**63) <= value < 2**63 and value == value.to_integral()
        else None
    )


NUMERIC_CELLS = [
    *(
        None,
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "0X1P3",
        "1_000",
        "1,204",
        "12%",
    ),
    *(
        "١٢",
        "1٢3",
        "1\xa0",
        "9" * 400,
        "9223372036854775807",
        "9223372036854775808",
        "1e-30",
    ),
    *("-9223372036854775808", "9007199254740993.0", "0" * 50 + "7", "1." + "0" * 50),
    *generate_random_strings([*"0011279..+-eEdfxp \t\n"]),
]


def test_number_parsing_matches_python(spark):
    expected = {cell: expected_number(cell) for cell in NUMERIC_CELLS}
    assert evaluate_expression(spark, cells.number("cell"), NUMERIC_CELLS) == expected
    is_number = evaluate_expression(spark, cells.is_number("cell"), NUMERIC_CELLS)
    assert is_number == {cell: value is not None for cell, value in expected.items()}


def test_identifier_parsing_matches_python(spark):
    expected = {cell: expected_id(cell) for cell in [*NUMERIC_CELLS, "1e-999999999"]}
    assert (
        evaluate_expression(spark, cells.parse_identifier("cell"), list(expected))
        == expected
    )


def test_missing_markers_require_exact_match(spark):
    non_missing = [" ", "Not Available", "na", "N/A ", "NONE"]
    actual = evaluate_expression(
        spark, cells.text("cell"), [None, *cells.MISSING_MARKERS, *non_missing]
    )
    assert sorted(filter(None, actual.values())) == sorted(non_missing)
    assert actual[""] is None


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["7/1/2021", "07/01/2021", "2021-07-01"], datetime.date(2021, 7, 1)
    )
    valid["2/29/2024"] = datetime.date(2024, 2, 29)
    invalid = [
        "02/30/2021",
        "2/29/2023",
        "13/1/2021",
        "0/1/2021",
        "7/1/21",
        "2021-7-1",
        "2021-07",
    ]
    invalid += [
        " 7/1/2021",
        "2021-07-01T0",
        "2021-07-01\n",
        "007/1/2021",
        "1/1/0000",
        None,
    ]
    assert evaluate_expression(
        spark, cells.date("cell"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_name_normalisation_matches_python_strip_and_title(spark):
    names = ["", *generate_random_strings([*"aBÉñЖ3'-|| \t\n\xa0$\\", "| "], longest=9)]
    actual = evaluate_expression(spark, tidy_name(F.col("cell")), names)
    assert actual == {name: name.strip().title() for name in names}


def test_strip_handles_long_internal_whitespace(spark):
    text = "a" + " " * 500_000 + "b"
    assert evaluate_expression(spark, strip(F.col("cell")), [f" {text}\n"]) == {
        f" {text}\n": text
    }


@pytest.mark.parametrize(
    ("show", "template"),
    [
        (display.percentage, "{:.1f}%"),
        (display.score, "{:.1f}/100"),
        (display.dollars, "${:,.0f}"),
    ],
)
def test_number_formatting_matches_python(spark, show, template):
    values = [hundredths / 100 for hundredths in range(-300, 13_000)] + [1234.5, 1e15]
    actual = evaluate_expression(spark, show("cell"), [*values, None], "double")
    assert actual == {value: template.format(value) for value in values} | {None: None}


def test_format_trimmed_omits_exponent_and_trailing_zeros(spark):
    expected = {
        1.5: "1.5",
        100.0: "100.0",
        0.0001: "0.0001",
        -2.25: "-2.25",
        3e9: "3000000000.0",
    }
    assert (
        evaluate_expression(
            spark, display.format_trimmed("cell"), list(expected), "double"
        )
        == expected
    )
