"""Column expressions shared by the jobs.

All are built from Spark's own functions so they stay inside whole-stage code
generation; none raises on dirty input, so they are safe under ANSI mode.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A start time must be exactly HH:mm:ss, hours 00-23, minutes and seconds 00-59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A plain decimal number such as 26.785 (digits, optionally a point and digits).
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# A lap time M:SS.mmm: minutes, two second digits below 60, three millisecond digits.
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_now() -> datetime:
    """The instant a run starts; stamped on every row the run writes."""
    return datetime.now(timezone.utc)


def race_start(date: str | Column, time: str | Column) -> Column:
    """UTC instant of a race date plus an ``HH:mm:ss`` start time.

    NULL when the date is NULL or the time is NULL, the text ``\\N`` or any other
    form (``14:00``, ``24:10:00``, ``2pm``).
    """
    d, t = col(date), col(time)
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t, F.lit(" +00:00"))
    return F.when(d.isNotNull() & t.rlike(CLOCK_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def plain_decimal(text: str | Column) -> Column:
    """DOUBLE of a plain decimal text; NULL for anything else (e.g. ``16:44.7``)."""
    t = col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` lap time; NULL for '', ``\\N`` or other forms."""
    t = col(text)
    minutes = F.regexp_extract(t, LAP_TIME, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, LAP_TIME, 2).try_cast("bigint")
    millis = F.regexp_extract(t, LAP_TIME, 3).try_cast("bigint")
    return F.when(t.rlike(LAP_TIME), minutes * 60000 + seconds * 1000 + millis)


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """``forename surname``; NULL if either part is NULL, parts not trimmed."""
    return F.concat(col(forename), F.lit(" "), col(surname))


def token(text: str | Column, separator: str, index: int) -> Column:
    """Zero-based piece of a text split at a literal separator; NULL if absent."""
    return F.get(F.split(col(text), _literal_pattern(separator), -1), index)


def joined(*parts: str | Column, separator: str = "") -> Column:
    """Concatenation that is NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces = []
    for i, part in enumerate(parts):
        if i and separator:
            pieces.append(F.lit(separator))
        pieces.append(col(part))
    return F.concat(*pieces)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Half-up rounding; Spark's ``round`` already rounds half away from zero."""
    return F.round(value, places)


def _literal_pattern(separator: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in separator)
