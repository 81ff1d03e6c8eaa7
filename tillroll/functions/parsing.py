"""Strict parsing of the sale date and time texts of a raw sales line.

Text is matched exactly, without trimming or recasing.  A date is valid when it
is a real calendar date written ``M/d/yyyy`` (month and day of one or two
digits) or ``yyyy-MM-dd``; a time is valid when it is ``H:mm`` or ``HH:mm`` on a
24-hour clock.  Everything is a built-in expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; ``\z`` anchors at the very end, so a trailing
# newline does not slip through as ``$`` would allow.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIME_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d\z"

# Reasons for quarantining a line, in the order they are tested.
REASON_NULL_INVOICE_ID = "null_invoice_id"
REASON_BAD_DATE = "bad_date"
REASON_BAD_TIME = "bad_time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(text: Column | str) -> Column:
    """Date of a ``M/d/yyyy`` or ``yyyy-MM-dd`` text; NULL for anything else.

    The shape is checked by a regular expression first and the calendar by
    ``try_to_date``, which returns NULL for days such as February 30.
    """
    t = _col(text)
    return (
        F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_sale_time(text: Column | str) -> Column:
    """``HH:mm:ss`` text of a valid ``H:mm``/``HH:mm`` time; NULL otherwise.

    ``9:05`` gives ``09:05:00``.
    """
    t = _col(text)
    return F.when(
        t.rlike(TIME_PATTERN),
        F.concat(F.lpad(F.substring_index(t, ":", 1), 2, "0"), F.lit(":"), F.substring_index(t, ":", -1), F.lit(":00")),
    ).otherwise(F.lit(None).cast("string"))


def invalid_reason(invoice_id: Column | str, invoice_date: Column | str, invoice_time: Column | str) -> Column:
    """First reason that makes a line invalid, or NULL for a valid line.

    Takes the invoice id and the already parsed date and time columns.
    """
    return (
        F.when(_col(invoice_id).isNull(), F.lit(REASON_NULL_INVOICE_ID))
        .when(_col(invoice_date).isNull(), F.lit(REASON_BAD_DATE))
        .when(_col(invoice_time).isNull(), F.lit(REASON_BAD_TIME))
    )


def is_valid_line(invoice_id: Column | str, invoice_date: Column | str, invoice_time: Column | str) -> Column:
    """True when the id is present and both date and time parsed."""
    return _col(invoice_id).isNotNull() & _col(invoice_date).isNotNull() & _col(invoice_time).isNotNull()
