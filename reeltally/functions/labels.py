"""Display labels used as grouping keys in the rankings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def staff_name() -> Column:
    """Concatenate first and last name with a space, treating nulls as empty strings."""
    return F.concat_ws("", "first_name", F.lit(" "), "last_name")


def plain_label(label: Column | str) -> Column:
    """Normalize a label by trimming spaces and lowercasing ASCII letters only."""
    return F.translate(F.trim(label), ascii_uppercase, ascii_lowercase)
