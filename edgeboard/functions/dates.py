"""Parsing of the box-score feed's ``game_date`` text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A game date is a four-digit year, a one- or two-digit month and a one- or
# two-digit day joined by '-', with nothing else around it.
GAME_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
GAME_DATE_FORMAT = "yyyy-M-d"


def parse_game_date(text: Column) -> Column:
    """Date for well-formed text naming a real calendar day, else null.

    ``2024-6-4`` and ``2024-06-04`` give the same date; blanks, words,
    day-first text, trailing spaces and impossible days such as ``2024-02-30``
    give null rather than failing the job.
    """
    return F.when(text.rlike(GAME_DATE_PATTERN), F.try_to_date(text, GAME_DATE_FORMAT))


def with_parsed_game_date(frame: DataFrame, column: str = "game_date") -> DataFrame:
    """Replace a text ``game_date`` by its parsed date; other types pass unchanged."""
    if isinstance(frame.schema[column].dataType, StringType):
        return frame.withColumn(column, parse_game_date(F.col(column)))
    return frame
