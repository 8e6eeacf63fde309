"""String expressions that normalize the case and surrounding spaces of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_TITLE_CASED_ASCII = r"\A(?:[A-Z0-9][a-z0-9]*+(?![A-Z])|[ -/:-@])*+\z"


def title_case(text: Column | str) -> Column:
    """Trim spaces and capitalize each alphanumeric token.

    Spark's ``initcap`` splits words only on spaces and would turn "Ride-Hail" into "Ride-hail".
    Most labels are already title-cased, so a cheap regex check lets them skip tokenization.
    """
    trimmed = trim(text)
    # Prepend a space so that words always fall at odd indexes.
    tokens = regexp_extract_all(concat(lit(" "), trimmed), lit(_WORD_OR_SEPARATOR), 0)
    cased = transform(
        tokens, lambda tok, i: when(i % 2 == 1, _capitalize(tok)).otherwise(tok)
    )
    normalized = substr(array_join(cased, ""), lit(2))
    return when(trimmed.rlike(_TITLE_CASED_ASCII), trimmed).otherwise(normalized)


def fold_case(text: Column | str) -> Column:
    """Trim and lowercase text, for comparisons that ignore case and surrounding spaces."""
    return lower(trim(text))


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))
