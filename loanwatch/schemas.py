"""Declared schemas of the raw inputs.

Inputs are read with these schemas rather than inferred ones, so that a
changed feed fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOAN_SNAPSHOTS = _schema(
    ("loan_id", LongType()), ("month", DateType()), ("orig_date", DateType()),
    ("customer_id", LongType()), ("receipt_no", LongType()), ("subclass", StringType()),
    ("product", StringType()), ("area_code", StringType()), ("ppd", IntegerType()),
    ("balance", LongType()), ("writeoff", LongType()), ("loaded_at", TimestampNTZType()),
)

BUREAU = _schema(
    ("record_date", DateType()), ("customer_id", LongType()), ("grade", IntegerType()),
    ("open_loans", IntegerType()), ("days_past_due", IntegerType()),
    ("low_credit_amount", LongType()),
)

APPLICATIONS = _schema(
    ("application_id", LongType()), ("receipt_no", LongType()),
    ("business_type", StringType()), ("applied_on", DateType()),
)

CREDIT_INFO = _schema(
    ("application_id", LongType()), ("grade", IntegerType()), ("model_version", StringType()),
)

INDICATORS = _schema(
    ("time", StringType()), ("stat_name", StringType()), ("item_code1", StringType()),
    ("item_name1", StringType()), ("item_name2", StringType()), ("item_name3", StringType()),
    ("data_value", StringType()),
)

HOUSING = _schema(("line_no", IntegerType()), ("line", StringType()))

EXPOSURE_HISTORY = _schema(
    ("month", DateType()), ("grade", IntegerType()), ("multi_debt", IntegerType()),
    ("latent_default", IntegerType()), ("low_credit", IntegerType()),
    ("balance", DoubleType()), ("loan_n", LongType()),
)

#: Exposure of earlier years, by sales area.
EXPOSURE_ARCHIVE = StructType([EXPOSURE_HISTORY.fields[0], StructField("area_code", StringType(), True), *EXPOSURE_HISTORY.fields[1:]])

HOUSING_REVISIONS = _schema(("month", DateType()), ("housing_index", DoubleType()))

INPUT_SCHEMAS = {
    "loan_snapshots": LOAN_SNAPSHOTS,
    "bureau": BUREAU,
    "applications": APPLICATIONS,
    "credit_info": CREDIT_INFO,
    "indicators": INDICATORS,
    "housing": HOUSING,
    "exposure_history": EXPOSURE_HISTORY,
    "exposure_archive": EXPOSURE_ARCHIVE,
    "housing_revisions": HOUSING_REVISIONS,
}

SNAPSHOT_COLUMNS = [f.name for f in LOAN_SNAPSHOTS.fields]
EXPOSURE_COLUMNS = [f.name for f in EXPOSURE_HISTORY.fields]
EXPOSURE_KEYS = ["month", "grade", "multi_debt", "latent_default", "low_credit"]

QUARANTINE = StructType(LOAN_SNAPSHOTS.fields + [StructField("reason", StringType(), True)])
