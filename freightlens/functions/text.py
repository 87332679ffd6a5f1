"""Display text built from numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """A number printed with exactly one decimal, half up ('355.0'); NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%.1f", F.round(x.cast("double"), 1)))


def compact_count(value: Column) -> Column:
    """1.2K / 3.5M style text; plain number below 1000."""
    v = value.cast("decimal(38,0)")
    return (
        F.when(v >= 1_000_000, F.concat(F.round(v / F.lit(1_000_000), 1).cast("decimal(38,1)").cast("string"), F.lit("M")))
        .when(v >= 1_000, F.concat(F.round(v / F.lit(1_000), 1).cast("decimal(38,1)").cast("string"), F.lit("K")))
        .otherwise(value.cast("string"))
    )


def file_stem(name: Column) -> Column:
    """File name without its last extension; a name without '.' is its own stem."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
