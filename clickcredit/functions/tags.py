"""Campaign tags written the same way everywhere."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: control characters, the Unicode separators (no-break spaces included) and the next-line sign.
_SPACE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"


def repaired_tag(tag: str) -> Column:
    """``tag`` lower-cased, without white space at its ends; NULL stays NULL. Repairing twice changes nothing more."""
    return F.lower(F.regexp_replace(F.col(tag), rf"\A{_SPACE}+|{_SPACE}+\z", ""))
