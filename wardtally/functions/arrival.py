"""Column expressions that normalize raw arrival fields for historical analyses and models."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from wardtally.functions.entries import field_text
from wardtally.functions.numbers import number_between
from wardtally.functions.text import UNKNOWN, null_if_empty, unknown_if_empty, strip
from wardtally.functions.times import parse_clock_text, utc_date
from wardtally.schemas import ARRIVAL_COLUMNS

MAX_AGE_YEARS = 120
MAX_WAIT_MINUTES = 1440


def patient_id() -> Column:
    """Return the raw patient ID, or null if it is empty."""
    return null_if_empty(col("patient_id"))


def has_patient() -> Column:
    """Check whether the arrival has a non-empty patient ID."""
    return col("patient_id") != ""


def department() -> Column:
    """Return the stripped department with its case preserved, or ``Unknown`` if null or blank."""
    return unknown_if_empty(strip(col("department_referral")))


def trimmed_department() -> Column:
    """Return the department without surrounding spaces. Only null maps to ``Unknown``."""
    return coalesce(trim("department_referral"), lit(UNKNOWN))


def stripped_department() -> Column:
    """Return the stripped department, with no default for null or blank values."""
    return strip(col("department_referral"))


def admission_flag() -> Column:
    """Return the stripped, lowercased admission flag without validating it."""
    return lower(strip(col("patient_admission_flag")))


def is_admitted() -> Column:
    """Check whether the admission flag is ``true``. Never null; ``yes`` and ``1`` do not match."""
    return admission_flag().eqNullSafe("true")


def is_discharged() -> Column:
    """Check whether the admission flag is ``false``. Never null."""
    return admission_flag().eqNullSafe("false")


def admission_status() -> Column:
    """Map the admission flag to ``admitted``, ``discharged`` or ``unknown``."""
    status = when(is_admitted(), "admitted").when(is_discharged(), "discharged")
    return status.otherwise("unknown")


def valid_wait() -> Column:
    """Return the wait in minutes if it is finite and non-negative, otherwise null."""
    return number_between(col("patient_waittime"), 0, sys.float_info.max)


def plausible_wait() -> Column:
    """Return the wait in minutes if it is between 0 and one day, otherwise null."""
    return number_between(col("patient_waittime"), 0, MAX_WAIT_MINUTES)


def plausible_age() -> Column:
    """Return the age in years if it is between 0 and 120, otherwise null."""
    return number_between(col("patient_age"), 0, MAX_AGE_YEARS)


def age_band() -> Column:
    """Bucket the age by decade, capped at 90. Missing or implausible ages map to -1."""
    age = plausible_age()
    decade = least(floor(age / 10) * 10, lit(90))
    return when(age.isNull(), -1).otherwise(decade).cast("int")


def sent_at() -> Column:
    """Parse the sender's timestamp, returning null if invalid or not in the expected format."""
    return parse_clock_text(col("patient_admin_date"))


def stored_date() -> Column:
    """Return the UTC date on which the arrival was archived."""
    return utc_date("stored_at")


def site() -> Column:
    """Return the pass-through field ``Site`` unchanged, or ``Unknown`` if missing or empty."""
    return unknown_if_empty(field_text(col("extra"), "Site"))


def dedup_key() -> Column:
    """Build a null-safe deduplication key from the six raw fields. Null differs from ``""``."""
    return struct(*ARRIVAL_COLUMNS)
