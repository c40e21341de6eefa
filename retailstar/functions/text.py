"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the feeds' loaders treat as blank padding
# (spaces, tabs, line breaks and other control characters).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def strip_control(col: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string.

    Spark's plain ``trim`` removes only spaces, so tabs and line breaks that pad
    the feed's fields would survive it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def normalize_gender(col: Column | str) -> Column:
    """Normalise free-text gender.

    The value is stripped; when more than one character remains only the first
    one is kept, upper-cased (``female`` gives ``F``); a single character or a
    blank is kept as it is (``m`` stays ``m``, a blank becomes ``''``).
    """
    stripped = strip_control(col)
    return F.when(
        F.length(stripped) > 1, F.upper(F.substring(stripped, 1, 1))
    ).otherwise(stripped)
