"""Column names and schemas for the library's input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

# Maps the six source field names of an arrival to their column names.
ARRIVAL_FIELDS = {
    "Patient Id": "patient_id",
    "Patient Admin Date": "patient_admin_date",
    "Patient Age": "patient_age",
    "Patient Waittime": "patient_waittime",
    "Patient Admission Flag": "patient_admission_flag",
    "Department Referral": "department_referral",
}
ARRIVAL_COLUMNS = tuple(ARRIVAL_FIELDS.values())

# Departments included in reports by default, in display order.
TARGET_DEPARTMENTS = ("Orthopedics", "Cardiology", "Neurology", "Psychiatry")

FIELD_LIST_TYPE = "array<struct<field_name: string, field_text: string>>"
ARCHIVE_SCHEMA = f"""
    archive_id bigint, patient_id string, patient_admin_date string, patient_age string,
    patient_waittime string, patient_admission_flag string, department_referral string,
    extra {FIELD_LIST_TYPE}, stored_at timestamp
"""
MESSAGES_SCHEMA = """
    message_id bigint, log_partition bigint, log_offset bigint, received_at timestamp,
    payload string
"""
# The unique key of a message. message_id may be a hash of these columns, so it can collide.
POSITION_COLUMNS = ("log_partition", "log_offset")
EXPORTS_SCHEMA = (
    "file_id bigint, file_name string, loaded_at timestamp, file_text string"
)
READINGS_SCHEMA = """
    reading_id bigint, store_id bigint, read_at timestamp, total_patients string,
    admitted_count string, discharged_count string, total_age string, total_wait string,
    department_counts array<struct<department: string, patients: string>>
"""
TARGETS_SCHEMA = "department string, list_position int"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, raising ``ValueError`` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(schema)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return df.select(*expected_schema.names)
