"""Ingest quality gate: row rules, accuracy per extract file, first errors.

The rules are column expressions evaluated in one projection; the per-file
accuracy is a grouped aggregate with map-side partial counts, so a very large
extract file costs one row per partition in the shuffle, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.codes import is_blank, strip_ws

REQUIRED_COLUMNS = ["port_of_arr", "port_of_dep", "carrier_scac_code", "master_carrier_scac_code", "vessel_imo"]
READY_THRESHOLD_PCT = 90.0
FIRST_ERRORS = 10


def _code_len_rule(col: str) -> F.Column:
    return F.length(F.coalesce(strip_ws(F.col(col)), F.lit(""))) != 4


def errors_column() -> F.Column:
    """The list of broken rules of a line, in rule order (empty when valid)."""
    imo = F.regexp_replace(F.coalesce(strip_ws(F.col("vessel_imo")), F.lit("")), r"\.0$", "")
    checks = [
        (is_blank(F.col("port_of_arr")), F.lit("port_of_arr is empty")),
        (is_blank(F.col("port_of_dep")), F.lit("port_of_dep is empty")),
        (_code_len_rule("carrier_scac_code"), F.lit("carrier_scac_code must be 4 characters")),
        (_code_len_rule("master_carrier_scac_code"), F.lit("master_carrier_scac_code must be 4 characters")),
        (~imo.rlike("^[0-9]{7}$"), F.format_string("vessel_imo must be exactly 7 digits (got '%s')", imo)),
    ]
    return F.array_compact(F.array(*[F.when(cond, msg) for cond, msg in checks]))


def check_rows(staging: DataFrame) -> DataFrame:
    """Every staged line with ``is_valid`` and its ``errors`` list."""
    return staging.withColumn("errors", errors_column()).withColumn("is_valid", F.size("errors") == 0)


def has_required_columns(df: DataFrame) -> bool:
    """True when every column the row rules read is present (names compared case-insensitively)."""
    present = {c.lower() for c in df.columns}
    return all(c in present for c in REQUIRED_COLUMNS)


def file_accuracy(staging: DataFrame, threshold: float = READY_THRESHOLD_PCT) -> DataFrame:
    """Per source file: lines, valid lines, accuracy in percent (2 decimals) and readiness.

    A file missing a required column scores 0.
    """
    if has_required_columns(staging):
        valid = F.col("is_valid")
        checked = check_rows(staging)
    else:
        valid = F.lit(False)
        checked = staging
    agg = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_rows")
    )
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("valid_rows").cast("decimal(20,0)") * 100 / F.col("rows"), 2).cast("double")
    )
    return agg.withColumn("accuracy_pct", pct).withColumn("ready", F.col("accuracy_pct") >= F.lit(threshold))


def first_errors(staging: DataFrame, n: int = FIRST_ERRORS) -> DataFrame:
    """The first ``n`` invalid lines of every file, in line order, with their errors."""
    w = Window.partitionBy("source_file").orderBy("file_row")
    return (
        check_rows(staging)
        .where(~F.col("is_valid"))
        .withColumn("error_rank", F.row_number().over(w))
        .where(F.col("error_rank") <= n)
        .select("source_file", "error_rank", "file_row", "errors")
    )
