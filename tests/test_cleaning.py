"""Property-based tests for the window and running cleaning rules."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import make_archive_row, create_df, collect_sorted_tuples, utc
from wardtally.operators.cleaning import CleaningRules, clean

RAW_COLUMNS = {
    "age": "patient_age",
    "wait_time": "patient_waittime",
    "admission_flag": "patient_admission_flag",
    "department": "department_referral",
}
_NUMBERS = st.floats(allow_nan=False, allow_infinity=False).map(repr)
_PADDING = st.text(" \t\n\u00a0\u3000", max_size=2)
_WORDS = (
    st.sampled_from(["", "True", "FALSE", "Cardiology", "NaN", "-inf"])
    | _NUMBERS
    | st.text()
)
_DIRTY = st.none() | st.tuples(_PADDING, _WORDS, _PADDING).map("".join)

dirty_rows_strategy = st.lists(st.tuples(_DIRTY, _DIRTY, _DIRTY, _DIRTY), min_size=10)
valid_rows_strategy = st.lists(
    st.tuples(
        _NUMBERS, _NUMBERS, st.sampled_from(["True", "false"]), st.just("Neurology")
    ),
    min_size=10,
)
fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def create_archive_df(spark, rows):
    stored_at = utc("2024-01-01")
    arrivals = [
        make_archive_row(archive_id, stored_at, "p", *fields)
        for archive_id, fields in enumerate(rows)
    ]
    return create_df(spark, "arrival_archive", arrivals)


def collect_typed_values(cleaned_df):
    return collect_sorted_tuples(cleaned_df.select("archive_id", *RAW_COLUMNS))


@pytest.mark.parametrize("rules", CleaningRules)
@fast_settings
@given(rows=dirty_rows_strategy)
def test_cleaning_is_idempotent(spark, rules, rows):
    cleaned_df = clean(create_archive_df(spark, rows), rules)
    string_columns = {
        raw_name: col(name).cast("string") for name, raw_name in RAW_COLUMNS.items()
    }
    assert repr(
        collect_typed_values(clean(cleaned_df.withColumns(string_columns), rules))
    ) == repr(collect_typed_values(cleaned_df))


@fast_settings
@given(rows=dirty_rows_strategy)
def test_running_rules_produce_finite_measures_and_nonblank_department(spark, rows):
    for _, age, wait, _, department in collect_typed_values(
        clean(create_archive_df(spark, rows), CleaningRules.RUNNING)
    ):
        assert math.isfinite(age) and math.isfinite(wait)
        assert department == department.strip() != ""


@fast_settings
@given(rows=valid_rows_strategy)
def test_window_and_running_rules_agree_on_valid_rows(spark, rows):
    archive_df = create_archive_df(spark, rows)
    assert collect_typed_values(
        clean(archive_df, CleaningRules.WINDOW)
    ) == collect_typed_values(clean(archive_df, CleaningRules.RUNNING))
