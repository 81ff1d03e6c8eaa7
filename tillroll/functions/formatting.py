"""Display strings for headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_metric(value: Column | str, style: str) -> Column:
    """Format a number for a report.

    Styles: ``money`` ($1,234.56), ``money0`` ($1,234), ``int`` (1,234 without
    grouping: the plain integer), ``fixed1``/``fixed2``/``fixed3`` (fixed
    decimals) and ``percent1`` (12.3%).  A NULL value gives a NULL string.
    """
    v = F.col(value) if isinstance(value, str) else value
    d = v.cast("double")
    if style == "money":
        out = F.concat(F.lit("$"), F.format_number(d, 2))
    elif style == "money0":
        out = F.concat(F.lit("$"), F.format_number(d, 0))
    elif style == "int":
        out = v.cast("long").cast("string")
    elif style.startswith("fixed"):
        out = F.format_string(f"%.{int(style[5:])}f", d)
    elif style.startswith("percent"):
        out = F.concat(F.format_string(f"%.{int(style[7:])}f", d), F.lit("%"))
    else:
        raise ValueError(f"unknown metric style: {style}")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out)
