"""Text cleaning.

Spark's ``trim`` removes only the space character. Source text is padded
with tabs and no-break spaces as well, so trimming here strips every Unicode
white-space character at both ends while keeping inner text and empty
strings. The class below is the Unicode White_Space property, written so
that both Java and RE2 regular expressions accept it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGES = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c).cast("string"), _EDGES, "")


def lower_trim(c: Column | str) -> Column:
    """Trimmed and lower-cased, used for codes such as statuses."""
    return F.lower(trim_ws(c))


def upper_trim(c: Column | str) -> Column:
    """Trimmed and upper-cased, used for currency codes."""
    return F.upper(trim_ws(c))
