"""Column roles and schemas of the patient record layout.

Operators take column names as arguments; this module holds the patient preset.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "record_id"
LABEL = "cardio"

# The 11 raw measurement, code and flag fields, in file order (label excluded).
RAW_FEATURES = [
    "age", "gender", "height", "weight", "ap_hi", "ap_lo",
    "cholesterol", "gluc", "smoke", "alco", "active",
]
# The 12 raw columns: the 11 fields above plus the label.
RAW_COLUMNS = RAW_FEATURES + [LABEL]

# Measurements that are trimmed on their quantile bounds by default.
TRIMMED_RAW = ["age", "height", "weight", "ap_hi", "ap_lo"]
# The same measurements after unit conversion (height in metres).
TRIMMED_PREPARED = ["age", "height_m", "weight", "ap_hi", "ap_lo"]
# Columns filled with medians after unit conversion.
FILLED_PREPARED = [
    "age", "gender", "height_m", "weight", "ap_hi", "ap_lo",
    "cholesterol", "gluc", "smoke", "alco", "active",
]
CATEGORY_COLUMNS = ["cholesterol", "gluc", "smoke", "alco", "active"]

# Training order of the nine model features; every assembly uses this order.
FEATURES = [
    "age", "gender", "cholesterol", "gluc", "smoke", "alco", "active", "bmi", "mean_ap",
]

# Ordering that picks the current version of a record: latest receipt, then file, then line.
VERSION_ORDER = ["received_at", "source_file", "line_no"]

# Field names of a patient export file, in their usual header order.
EXPORT_FIELDS = [
    "id", "age", "gender", "height", "weight", "ap_hi", "ap_lo",
    "cholesterol", "gluc", "smoke", "alco", "active", "cardio",
]

RAW_TYPES = {
    "age": IntegerType(), "gender": IntegerType(), "height": IntegerType(),
    "weight": DoubleType(), "ap_hi": IntegerType(), "ap_lo": IntegerType(),
    "cholesterol": IntegerType(), "gluc": IntegerType(), "smoke": IntegerType(),
    "alco": IntegerType(), "active": IntegerType(), "cardio": IntegerType(),
}

CHECKUP_SCHEMA = StructType(
    [StructField(KEY, LongType())]
    + [StructField(c, RAW_TYPES[c]) for c in RAW_COLUMNS]
    + [
        StructField("site_code", StringType()),
        StructField("examined_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)
CHECKUP_COLUMNS = [f.name for f in CHECKUP_SCHEMA.fields]

INTAKE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

PROFILE_SCHEMA = StructType(
    [StructField("profile_id", LongType())]
    + [StructField(c, RAW_TYPES[c]) for c in RAW_FEATURES]
    + [StructField("created_at", TimestampType())]
)

SCORE_LOG_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("record_id", LongType()),
    StructField("label", DoubleType()),
    StructField("probability", ArrayType(DoubleType())),
    StructField("prediction", DoubleType()),
    StructField("scored_at", TimestampType()),
])

SCENARIO_SCHEMA = StructType([
    StructField("grid_name", StringType()),
    StructField("column_name", StringType()),
    StructField("mode", StringType()),
    StructField("value", DoubleType()),
])

PREPARED_COLUMNS = [KEY] + FEATURES[:7] + ["bmi", "mean_ap", LABEL]

BOOLEAN = BooleanType()
