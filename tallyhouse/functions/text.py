"""Unicode name folding, used to find name variants.

Spark has no built-in Unicode full case folding or accent stripping, so these
are Arrow-batched Pandas UDFs.  They only ever run over distinct names of a
dimension (products, customers), never per transaction.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .shipping import ship_by_value

ship_by_value(__name__)


def fold_name(s: str | None) -> str | None:
    return None if s is None else s.strip().casefold()


def fold_name_and_accents(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@pandas_udf(StringType())
def case_fold(names: pd.Series) -> pd.Series:
    """Surrounding white space removed, then Unicode full case folding."""
    return names.map(fold_name)


@pandas_udf(StringType())
def fold_case_and_accents(names: pd.Series) -> pd.Series:
    """Unicode full case folding, canonical decomposition, combining marks removed.
    Spaces are kept."""
    return names.map(fold_name_and_accents)
