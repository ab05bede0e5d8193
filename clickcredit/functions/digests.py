"""Short fingerprints that stand for whole rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: each value with its length before it, NULL as a bare dash."""
    values = [F.col(c).cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256))
