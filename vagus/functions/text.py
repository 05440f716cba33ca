"""Scalar column helpers.

Every helper returns a ``Column`` and is safe with ANSI mode on: bad text
gives null instead of an error, and ``NaN`` never appears, because numbers
are recognised by pattern before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.  Text that does
# not match (NA, NaN, empty, junk) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# h:mm:ss with any number of hour digits and minutes and seconds below 60.
HMS_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"

# mm:ss with two-digit seconds below 60.
MMSS_PATTERN = r"^([0-9]+):([0-5][0-9])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and carriage returns included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_trailing(c: Column | str) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), r"\s+$", "")


def nullif_empty(c: Column | str) -> Column:
    """Null for the empty string, which is what a failed regex match returns."""
    c = _col(c)
    return F.when(c != "", c)


def regex_group(c: Column | str, pattern: str, group: int) -> Column:
    """The capture group of the first match, or null when nothing matches."""
    return nullif_empty(F.regexp_extract(_col(c), pattern, group))


def parse_number(c: Column | str, decimal_comma: bool = False) -> Column:
    """Text to double; anything that is not a plain decimal number is null."""
    c = F.trim(_col(c))
    if decimal_comma:
        c = F.translate(c, ",", ".")
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_hms(c: Column | str) -> Column:
    """``h:mm:ss`` to seconds as a double; other text is null."""
    c = _col(c)
    ok = c.rlike(HMS_PATTERN)
    h = F.regexp_extract(c, HMS_PATTERN, 1).try_cast("double")
    m = F.regexp_extract(c, HMS_PATTERN, 2).try_cast("double")
    s = F.regexp_extract(c, HMS_PATTERN, 3).try_cast("double")
    return F.when(ok, h * 3600 + m * 60 + s)


def parse_mmss(c: Column | str) -> Column:
    """``mm:ss`` to seconds as a double; other text is null."""
    c = _col(c)
    ok = c.rlike(MMSS_PATTERN)
    m = F.regexp_extract(c, MMSS_PATTERN, 1).try_cast("double")
    s = F.regexp_extract(c, MMSS_PATTERN, 2).try_cast("double")
    return F.when(ok, m * 60 + s)


def base_name(c: Column | str) -> Column:
    """The last path component of a file path."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def remove_first(c: Column | str, text: str) -> Column:
    """Remove the first occurrence of a literal ``text``."""
    import re

    lit = re.escape(text)
    return F.regexp_replace(_col(c), rf"^(.*?){lit}(.*)$", "$1$2")


def clean_metric_name(c: Column | str) -> Column:
    """Snake-case a metric name: ``HF %`` gives ``hf_percent``.

    Lower-case, ``%`` becomes ``percent``, each run of characters other than
    a-z and 0-9 becomes one underscore, and outer underscores go.  Each name
    is cleaned on its own, so no duplicate suffix is added or removed.
    """
    c = F.lower(_col(c))
    c = F.regexp_replace(c, "%", "percent")
    c = F.regexp_replace(c, r"[^a-z0-9]+", "_")
    return F.regexp_replace(c, r"^_+|_+$", "")


def study_id(code: Column | str, width: int = 3, role: str = "S") -> Column:
    """Participant code to study id: trimmed, zero-padded to ``width``, plus role.

    Codes longer than ``width`` are kept whole (``lpad`` alone would cut them).
    """
    c = strip_ws(code)
    padded = F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
    return F.concat(padded, F.lit(role))


def role_of(study: Column | str) -> Column:
    """The role letter of a study id: its last character."""
    c = _col(study)
    return F.substring(c, -1, 1)
