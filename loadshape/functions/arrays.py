"""Array expressions for daily profiles.

Everything here returns a ``Column`` built from Spark built-ins (higher-order
functions, arithmetic, string functions), so it runs inside the JVM and is
evaluated once per row where it is used. Slots are 0-based in names and
parameters; Spark arrays are 1-based, which only these helpers deal with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshape import SLOTS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_total(c: Column | str) -> Column:
    """Left-to-right sum of a double array (0.0 for an empty one)."""
    return F.aggregate(_col(c), F.lit(0.0), lambda acc, x: acc + x)


def slice_slots(c: Column | str, skip_first: int = 0, skip_last: int = 0) -> Column:
    """The readings without ``skip_first`` leading and ``skip_last`` trailing slots."""
    arr = _col(c)
    if skip_first == 0 and skip_last == 0:
        return arr
    length = F.size(arr) - F.lit(skip_first + skip_last)
    return F.slice(arr, F.lit(skip_first + 1), length)


def slot_mean(c: Column | str, skip_first: int = 1, skip_last: int = 0) -> Column:
    """Mean of the readings after dropping edge slots.

    The project's day mean leaves slot 0 out (``skip_first=1``): it is the mean of
    slots 1 to 143. ``skip_first=0`` gives the plain mean of all slots.
    """
    part = slice_slots(c, skip_first, skip_last)
    return array_total(part) / F.size(part)


def is_complete(c: Column | str, width: int = SLOTS) -> Column:
    """True when the array is non-null, has ``width`` elements and none is null."""
    arr = _col(c)
    return F.coalesce(
        (F.size(arr) == F.lit(width)) & ~F.exists(arr, lambda x: x.isNull()),
        F.lit(False),
    )


def number_text(c: Column | str) -> Column:
    """A double as plain decimal text that parses back to the same double.

    Starts from Java's shortest round-trip form and rewrites its scientific
    notation (used below 1e-3 and from 1e7) into plain digits by moving the
    decimal point, so no digit is added or lost.
    """
    s = _col(c).cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits = F.concat(F.regexp_extract(s, r"^-?(\d)\.", 1), F.regexp_extract(s, r"\.(\d+)E", 1))
    digits = F.regexp_replace(digits, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int") + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)


def split_label(values: Column | str) -> tuple[Column, Column]:
    """The features and the label of an array whose last value is the label."""
    return slice_slots(values, 0, 1), F.element_at(_col(values), -1)
