"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillwise.functions.columns import ColumnOrName


def upper_case(text: ColumnOrName) -> Column:
    """Convert to upper case using Unicode rules. Without a collation, Spark uses the JVM locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def lower_case(text: ColumnOrName) -> Column:
    """Convert to lower case using Unicode rules."""
    return lower(collate(text, "UNICODE")).cast("string")


def _capitalize_letters(run: Column) -> Column:
    capitalized = concat(initcap(substring(run, 1, 1)), lower_case(substr(run, lit(2))))
    return when(run.rlike(r"^\p{L}"), capitalized).otherwise(run)


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case, treating every non-letter character as a word delimiter.

    Delimiters are preserved, so ``d'oeste-sul`` becomes ``D'Oeste-Sul``. By contrast,
    Spark's ``initcap`` starts a new word only after a space.
    """
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, _capitalize_letters), "")
