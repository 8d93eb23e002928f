"""Payment-type labels for taxi trips."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payment codes and their descriptions; code 5, null and every other code are "Unknown".
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
UNKNOWN_PAYMENT = "Unknown"

SQL_FUNCTION_NAME = "payment_type_description"


def payment_type_description(code: str | Column) -> Column:
    """Description of a payment code, built from :data:`PAYMENT_TYPE_DESCRIPTIONS`."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr.otherwise(UNKNOWN_PAYMENT)


def register_payment_type_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the labelling as a temporary SQL function ``name(code)``."""
    branches = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPE_DESCRIPTIONS.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code BIGINT) RETURNS STRING "
        f"RETURN CASE code {branches} ELSE '{UNKNOWN_PAYMENT}' END"
    )
    return name
