"""Check rows: the common shape of every validation result.

A check row is ``validation_type, object_name, source_value, target_value,
status, remarks``.  Values are compared in their own type first and only then
rendered as text, so ``10`` and ``10.0`` or two NULLs compare as values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PASS = "PASS"
FAIL = "FAIL"
PENDING = "PENDING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"

CHECK_COLUMNS = ["validation_type", "object_name", "source_value", "target_value",
                 "status", "remarks"]


def as_text(c: Column) -> Column:
    """Render a compared value as text; arrays become comma-joined lists."""
    return c.cast("string")


def equality_check(validation_type: str, object_name: Column, source: Column,
                   target: Column) -> list[Column]:
    """Columns of a check that passes when ``source`` equals ``target`` (NULL equals NULL)."""
    same = source.eqNullSafe(target)
    return [
        F.lit(validation_type).alias("validation_type"),
        object_name.alias("object_name"),
        as_text(source).alias("source_value"),
        as_text(target).alias("target_value"),
        F.when(same, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(same, F.lit("Values Match")).otherwise(F.lit("Values Mismatch")).alias("remarks"),
    ]


def not_null_check(validation_type: str, object_name: Column, value: Column) -> list[Column]:
    """Columns of a check that passes when ``value`` is not NULL."""
    present = value.isNotNull()
    return [
        F.lit(validation_type).alias("validation_type"),
        object_name.alias("object_name"),
        F.lit("NOT NULL").alias("source_value"),
        F.when(present, F.lit("NOT NULL")).otherwise(F.lit("NULL")).alias("target_value"),
        F.when(present, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(present, F.lit("Validation Passed")).otherwise(F.lit("Null Value Found")).alias("remarks"),
    ]


def found_check(validation_type: str, object_name: Column, source_value: Column,
                found: Column, found_value: Column, remarks: str) -> list[Column]:
    """Columns of an existence check: ``found_value`` when found, else ``MISSING``."""
    return [
        F.lit(validation_type).alias("validation_type"),
        object_name.alias("object_name"),
        source_value.alias("source_value"),
        F.when(found, found_value).otherwise(F.lit("MISSING")).alias("target_value"),
        F.when(found, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.lit(remarks).alias("remarks"),
    ]


def half_up_percentage(part: str, total: str) -> Column:
    """``part / total * 100`` rounded half up to 2 places, exactly; NULL when total is 0.

    Integer division avoids the double rounding that a float or a fixed-scale
    decimal division would introduce.
    """
    return F.expr(
        f"CASE WHEN `{total}` > 0 THEN "
        f"((CAST(`{part}` AS BIGINT) * 20000 + `{total}`) DIV (CAST(`{total}` AS BIGINT) * 2)) / 100D END")


def check_report(checks: DataFrame, with_percentage: bool = True) -> DataFrame:
    """Totals per validation type: checks, passed (SUCCESS) and failed (the rest)."""
    agg = checks.groupBy("validation_type").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == SUCCESS).alias("passed_checks"))
    out = agg.withColumn("failed_checks", F.col("total_checks") - F.col("passed_checks"))
    cols = ["validation_type", "total_checks", "passed_checks", "failed_checks"]
    if with_percentage:
        out = out.withColumn("pass_percentage",
                             half_up_percentage("passed_checks", "total_checks"))
        cols.append("pass_percentage")
    return out.select(*cols)
