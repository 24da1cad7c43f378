"""Several text columns as one, for rows on their way through a shuffle.

There every column of a row takes up whole words of eight bytes, which is more than many
short texts need.  Any text and null come back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_BETWEEN, _ESCAPE = "\x01", "\x02"
_NULL = _ESCAPE + "n"


def _replaced(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def packed(columns: list[str]) -> Column:
    """The texts of ``columns`` in one, for ``unpacked``."""
    escaped = [_replaced(_replaced(F.col(c), _ESCAPE, _ESCAPE + "b"), _BETWEEN, _ESCAPE + "a") for c in columns]
    return F.concat_ws(_BETWEEN, *[F.coalesce(c, F.lit(_NULL)) for c in escaped])


def unpacked(texts: Column, columns: list[str]) -> dict[str, Column]:
    """Each of ``columns`` from ``texts``, the result of splitting what ``packed`` gave with ``split``."""
    def text(i: int) -> Column:
        t = F.get(texts, F.lit(i))
        return F.when(t != _NULL, _replaced(_replaced(t, _ESCAPE + "a", _BETWEEN), _ESCAPE + "b", _ESCAPE))
    return {c: text(i) for i, c in enumerate(columns)}


def split(c: str) -> Column:
    return F.split(c, _BETWEEN)
