"""Writers for scored pairs: a header and one line per request, in request order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_predictions(scored: DataFrame, path: str, columns: list[str], order: str = "request_id",
                      key_sep: str | None = None) -> None:
    """Write ``columns`` as CSV with a header, sorted by ``order``.

    With ``key_sep`` the key columns (all but the last) are joined into one field,
    as in ``user-item,prediction`` files.  The sort is a range shuffle, and files
    are numbered in range order, so reading the parts in name order gives request
    order without a single-task write.
    """
    out = scored.orderBy(order)
    if key_sep:
        keys, value = columns[:-1], columns[-1]
        out = out.select(F.concat_ws(key_sep, *keys).alias(key_sep.join(keys)), value)
    else:
        out = out.select(*columns)
    out.write.mode("overwrite").option("header", True).csv(path)
