"""Text normalisation as built-in column expressions.

Spark's ``trim`` removes only the ASCII space and ``initcap`` capitalises
only after white space, so names such as ``D'COSTA`` or ``mary-ann`` need
their own expressions. Both stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: Unicode spaces, tabs, newlines.
_OUTER_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"

# A run of letters or a run of anything else.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def strip_space(col: Column) -> Column:
    """Remove outer white space, Unicode spaces and tabs included."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``O'NEIL`` becomes ``O'Neil`` and ``mary-jane`` becomes ``Mary-Jane``;
    accented and non-Latin letters follow the same rule. Non-letters are kept
    as they are. Null stays null.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
