"""Text tidying rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title case starts a new word after each of these characters.
WORD_BREAKS = " .-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only (tabs and newlines are kept)."""
    return F.btrim(_col(c), F.lit(" "))


def upper_trim(c: Column | str) -> Column:
    """Trim spaces, then upper-case: the canonical form of codes and enum values."""
    return F.upper(trim_spaces(c))


def title_case(c: Column | str) -> Column:
    """Lower-case the value, then upper-case the first letter of every word.

    Words break after a space, a hyphen or a full stop, so ``"dr. jean-paul"`` becomes
    ``"Dr. Jean-Paul"``. Spark's ``initcap`` breaks at spaces only, so the value is split
    on a zero-width lookbehind and rejoined; it stays a JVM expression. Most values need no
    more than ``initcap``, which is several times faster: ASCII text without a letter right
    after a hyphen or a full stop.
    """
    c = _col(c)
    pieces = F.split(F.lower(c), "(?<=[ .\\-])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.rlike(r"[.\-][A-Za-z]|[^\x00-\x7F]"), F.array_join(capped, "")).otherwise(F.initcap(c))


def tidy_title(c: Column | str) -> Column:
    """Trim spaces, then title-case: places, departments and doctor names."""
    return title_case(trim_spaces(c))
