from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from scorebook.functions.codes import (
    clean_name,
    game_type_id,
    game_type_name,
    hand_code,
)
from scorebook.functions.dates import utc_date, utc_month, week_end
from scorebook.functions.parsing import parse_as, read_count, read_date, read_utc_time
from scorebook.functions.stats import outs
from tests.builders import make_df, values
from tests.settings import overridden

pytestmark = pytest.mark.usefixtures("spark")


def assert_function_results(column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = make_df(f"ip {data_type}", [{"ip": value} for value in cases])
    assert dict(values(input_df.withColumn("result", column_fn(F.col("ip"))))) == cases


def test_read_count_accepts_optional_sign_and_up_to_nine_ascii_digits():
    invalid_inputs = [
        "",
        " ",
        "2.0",
        "1e3",
        "1234567890",
        "3\n",
        "\t3",
        "٣",
        "- 1",
        None,
    ]
    assert_function_results(
        read_count,
        {" 12 ": 12, "+7": 7, "-007": -7, "999999999": 999_999_999}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_as_double_accepts_finite_decimals_with_one_to_eighteen_digits():
    valid_cases = {
        ".333": 0.333,
        "5.": 5.0,
        " -5.2": -5.2,
        "3": 3.0,
        "0." + "0" * 16 + "1": 1e-17,
    }
    invalid_inputs = [
        "-.--",
        ".",
        "+",
        "NaN",
        "inf",
        "1e3",
        "1d",
        "1.2.3",
        "1" * 19,
        "0." + "1" * 18,
    ]
    assert_function_results(
        lambda col: parse_as(col, "double"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_read_date_requires_valid_full_iso_date():
    invalid_inputs = [
        "2025-02-29",
        "2025-7-18",
        "2025-07",
        "07/18/2025",
        "2025-07-18 12:00",
        "0000-01-01",
    ]
    assert_function_results(
        read_date, {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    )


def test_read_utc_time_requires_explicit_utc_time_zone():
    instant = datetime(2025, 8, 4, 7, 52, 43, 95098, UTC)
    valid_cases = {
        "2025-08-04T07:52:43.095098Z": instant,
        "2025-08-04T07:52:43.095098+00:00": instant,
    }
    assert_function_results(
        read_utc_time,
        valid_cases
        | dict.fromkeys(["2025-08-04T07:52:43", "2025-08-04T07:52:43+02:00", "now"]),
    )


def test_code_lookups_require_exact_match():
    assert_function_results(
        game_type_id,
        dict(zip("RFDLWPS", [1, 2, 2, 2, 2, 2, 4]))
        | dict.fromkeys(["E", "r", "R ", None]),
    )
    assert_function_results(
        game_type_name,
        {1: "Regular Season", 2: "Postseason", 3: None, 4: "Spring Training"},
        "int",
    )
    assert_function_results(
        hand_code,
        {"Right": "R", "Left": "L", "Switch": "S", "Both": None, "right": None},
    )


def test_clean_name_removes_only_ascii_apostrophes():
    assert_function_results(
        clean_name, {"D'Arcy": "DArcy", " O’Neil ": " O’Neil ", "''": "", None: None}
    )


def test_innings_convert_to_outs():
    assert_function_results(
        lambda _: outs(),
        {5.2: 17, 0.1: 1, 9.0: 27, 5.5: 20, -0.1: 6, None: None},
        "double",
    )


def test_weeks_end_on_sunday():
    assert_function_results(
        week_end,
        {date(2024, 12, 29): date(2024, 12, 29), date(2024, 12, 30): date(2025, 1, 5)},
        "date",
    )


def test_utc_date_and_month_ignore_session_time_zone(spark):
    month_end = datetime(2025, 7, 31, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_function_results(
            utc_date,
            {month_end: month_end.date(), before_epoch: before_epoch.date()},
            "timestamp",
        )
        assert_function_results(utc_month, {month_end: 202507}, "timestamp")
