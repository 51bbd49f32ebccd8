"""Parsing the date formats the review sources send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Sat Oct 07 13:05:00 -0700 2017': day name, month name, day, time, offset, year.
_LONG_FORM = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}:\d{2}:\d{2}) [+-]\d{4} (\d{4})$"


def parse_long_form(text: Column) -> Column:
    """Wall-clock timestamp_ntz of the long app form; the day name and the offset
    are ignored, so the time is never shifted to UTC. Null when it does not parse."""
    trimmed = F.trim(text)
    rebuilt = F.when(
        trimmed.rlike(_LONG_FORM),
        F.concat_ws(" ",
                    F.regexp_extract(trimmed, _LONG_FORM, 4),
                    F.initcap(F.regexp_extract(trimmed, _LONG_FORM, 1)),
                    F.lpad(F.regexp_extract(trimmed, _LONG_FORM, 2), 2, "0"),
                    F.regexp_extract(trimmed, _LONG_FORM, 3)))
    return F.try_to_timestamp(rebuilt, F.lit("yyyy MMM dd HH:mm:ss")).cast("timestamp_ntz")


def parse_review_date(text: Column) -> Column:
    """Date from yyyy-MM-dd (web), MM/dd/yyyy (import) or the long app form; null
    when none fits or the calendar date does not exist."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso, us, F.to_date(parse_long_form(text)))
