"""Name normalisation for matching spellings across feeds."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")
_NOT_LETTERS = re.compile("[^a-z]+")


def normal_name_text(name: str | None) -> str | None:
    """NFC-normalise, trim, collapse inner white space and fully case-fold."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    return _SPACES.sub(" ", text.strip()).casefold()


def name_key_text(name: str | None) -> str | None:
    """The bare letters of a name, first name first, by which feeds that spell it differently agree.

    "Núñez, Zoë" and " ZOE NUNEZ " both give "zoe nunez".
    """
    if name is None:
        return None
    if name.count(",") == 1:
        last, first = name.split(",")
        name = f"{first} {last}"
    plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode().lower()
    return _NOT_LETTERS.sub(" ", plain).strip()


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow form of :func:`name_key_text`; apply it to distinct names."""
    return names.map(name_key_text, na_action="ignore")


@F.pandas_udf(StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_name_text, na_action="ignore")


def normal_name(name: Column) -> Column:
    """Vectorised (Arrow) form of :func:`normal_name_text`.

    Spark has no Unicode normalisation or full case folding, so this is the
    one Python step; apply it to distinct names, not to every row.
    """
    return _normal_name(name)
