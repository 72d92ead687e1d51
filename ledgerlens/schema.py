"""Field lists and declared types of the transaction data model.

A stored transaction has 25 nullable fields: 23 transaction fields, a free
note ``text`` and the flag ``is_fraudulent``.  Labelled input carries the 23
fields, ``text`` and the ground-truth label ``is_fraud``.  Messages on the
transaction topic carry the 23 fields as one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 23 transaction fields in record order, with their types.
TRANSACTION_FIELDS: list[tuple[str, str]] = [
    ("transaction_id", "string"),
    ("customer_id", "string"),
    ("card_number", "string"),
    ("timestamp", "string"),
    ("merchant_category", "string"),
    ("merchant_type", "string"),
    ("merchant", "string"),
    ("amount", "double"),
    ("currency", "string"),
    ("country", "string"),
    ("city", "string"),
    ("city_size", "string"),
    ("card_type", "string"),
    ("card_present", "boolean"),
    ("device", "string"),
    ("channel", "string"),
    ("device_fingerprint", "string"),
    ("ip_address", "string"),
    ("distance_from_home", "int"),
    ("high_risk_merchant", "boolean"),
    ("transaction_hour", "int"),
    ("weekend_transaction", "boolean"),
    ("velocity_last_hour", "string"),
]

TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]
STORED_FIELDS = TRANSACTION_FIELDS + [("text", "string"), ("is_fraudulent", "boolean")]
STORED_COLUMNS = [name for name, _ in STORED_FIELDS]
LABELLED_FIELDS = TRANSACTION_FIELDS + [("text", "string"), ("is_fraud", "boolean")]
LABELLED_COLUMNS = [name for name, _ in LABELLED_FIELDS]

KEY = "transaction_id"
FLAG = "is_fraudulent"
LABEL = "is_fraud"

# Fields the model never sees: identifiers, free text and the opaque velocity string.
NON_FEATURE_FIELDS = [
    "card_number",
    "transaction_id",
    "customer_id",
    "timestamp",
    "merchant",
    "device_fingerprint",
    "ip_address",
    "velocity_last_hour",
]

# The 15 model features by role, in record order.
NUMERIC_FEATURES = ["amount", "distance_from_home", "transaction_hour"]
CATEGORICAL_FEATURES = [
    "merchant_category",
    "merchant_type",
    "currency",
    "country",
    "city",
    "city_size",
    "card_type",
    "device",
    "channel",
]
BOOLEAN_FEATURES = ["card_present", "high_risk_merchant", "weekend_transaction"]
FEATURES = [c for c in TRANSACTION_COLUMNS if c not in NON_FEATURE_FIELDS]
FEATURE_ROLES = {
    **{f: "numeric" for f in NUMERIC_FEATURES},
    **{f: "categorical" for f in CATEGORICAL_FEATURES},
    **{f: "boolean" for f in BOOLEAN_FEATURES},
}

_SPARK_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "timestamp": TimestampType(),
}


def struct_type(fields: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from (name, type name) pairs."""
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


TRANSACTION_SCHEMA = struct_type(TRANSACTION_FIELDS)
STORED_SCHEMA = struct_type(STORED_FIELDS)
LABELLED_SCHEMA = struct_type(LABELLED_FIELDS)

# A topic message shaped like Spark's Kafka source (value already decoded to text).
TOPIC_FIELDS = [
    ("partition", "int"),
    ("offset", "bigint"),
    ("timestamp", "timestamp"),
    ("value", "string"),
]
TOPIC_SCHEMA = struct_type(TOPIC_FIELDS)

MANUAL_ENTRY_SCHEMA = struct_type(
    [
        ("entry_id", "bigint"),
        ("received_at", "timestamp"),
        ("transaction_id", "string"),
        ("amount", "double"),
        ("location", "string"),
        ("is_fraudulent", "boolean"),
    ]
)

TREND_REQUEST_SCHEMA = struct_type(
    [
        ("request_id", "bigint"),
        ("requested_at", "timestamp"),
        ("start_date", "string"),
        ("end_date", "string"),
        ("currency", "string"),
    ]
)

MODEL_SCHEMA = struct_type(
    [
        ("model_id", "bigint"),
        ("model_name", "string"),
        ("feature", "string"),
        ("role", "string"),
        ("weight", "double"),
    ]
)


def conform(df: DataFrame, fields: list[tuple[str, str]] = STORED_FIELDS, extra: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto the declared fields.

    Present columns are cast to their declared type with ``try_cast`` (a value
    that cannot be represented becomes NULL rather than failing the job),
    missing columns become typed NULLs and unknown columns are discarded.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, type_name in fields:
        if name in present:
            cols.append(F.col(name).try_cast(type_name).alias(name))
        else:
            cols.append(F.lit(None).cast(type_name).alias(name))
    return df.select(*cols, *(extra or []))


def drop_label(df: DataFrame) -> DataFrame:
    """Remove the ground-truth label before data leaves the training side.

    Raises ``ValueError`` when the label column is absent, so that a job
    given the wrong input publishes nothing.
    """
    if LABEL not in df.columns:
        raise ValueError(f"input has no {LABEL!r} column; refusing to publish")
    return df.drop(LABEL)
