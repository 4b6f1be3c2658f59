"""Column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest-averages methods and the divisor d(k) of each, k = 1, 2, ...
#   sainte_lague     k - 0.5
#   dhondt           k
#   huntington_hill  sqrt(k (k - 1))
#   adams            k - 1
METHODS = ("sainte_lague", "dhondt", "huntington_hill", "adams")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def divisor(method: Column | str, k: Column | str,
            first_divisor: Column | str | float | None = None) -> Column:
    """Divisor d(k) of a highest-averages method.

    ``method`` is a column (or a literal method name) holding one of
    :data:`METHODS`; an unknown name raises at run time instead of silently
    giving no seats.  A non-NULL ``first_divisor`` replaces d(1).
    """
    m = F.lit(method) if isinstance(method, str) and method in METHODS else _col(method)
    kd = _col(k).cast("double")
    base = (
        F.when(m == "sainte_lague", kd - F.lit(0.5))
        .when(m == "dhondt", kd)
        .when(m == "huntington_hill", F.sqrt(kd * (kd - F.lit(1.0))))
        .when(m == "adams", kd - F.lit(1.0))
        .otherwise(F.raise_error(F.concat(F.lit("unknown seat method: "),
                                          F.coalesce(m, F.lit("NULL")))).cast("double"))
    )
    if first_divisor is None:
        return base
    fd = F.lit(float(first_divisor)) if isinstance(first_divisor, (int, float)) else _col(first_divisor)
    return F.when((_col(k) == 1) & fd.isNotNull(), fd.cast("double")).otherwise(base)


def strip_whitespace(text: Column | str) -> Column:
    """``text`` without leading and trailing white space (blanks, tabs, line breaks).

    Unlike ``trim``, which removes only blanks.
    """
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_position(text: Column | str) -> Column:
    """A list position printed on a page: the integer, or 0 when empty or not a number."""
    return F.coalesce(F.trim(_col(text)).try_cast("int"), F.lit(0))


def parse_votes(text: Column | str) -> Column:
    """A vote count printed with '.' thousands separators; every '.' is removed.

    '1.234.567' is 1234567.  NULL when what remains is not a number.
    """
    return F.regexp_replace(F.trim(_col(text)), r"\.", "").try_cast("long")


def format_thousands(votes: Column | str) -> Column:
    """Print an integer with '.' as thousands separator and no decimals."""
    return F.translate(F.format_number(_col(votes), 0), ",", ".")


def strip_first_die(name: Column | str) -> Column:
    """Remove the first occurrence of 'DIE ' from a party name."""
    return F.regexp_replace(_col(name), r"^(.*?)DIE ", "$1")


def recode_gender(mark: Column | str) -> Column:
    """Hand-entered gender mark: NULL or '' is 'm', exactly 'ja' is 'w', anything else NULL."""
    c = _col(mark)
    return F.when(c.isNull() | (c == ""), F.lit("m")).when(c == "ja", F.lit("w"))


def recode_migration(mark: Column | str) -> Column:
    """Hand-entered migration mark: NULL or '' is 'nein', anything else unchanged."""
    c = _col(mark)
    return F.when(c.isNull() | (c == ""), F.lit("nein")).otherwise(c)
