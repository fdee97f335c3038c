"""Column expressions for cleaning text, capitalising words and mapping codes to labels."""

from collections.abc import Mapping
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column

# Characters preserved by cleaning: ASCII letters, digits, whitespace and common punctuation.
# Java regex matches an enumerated character class with one lookup; ranges are much slower.
ALLOWED_CHARACTERS = ascii_letters + digits + r""" \t\r\n\f,.'";:!?()_&%$#@"""

# Labels for registry codes, and the default label for unmapped codes.
MARITAL_STATUS_LABELS = {"M": "MARRIED", "S": "SINGLE", "D": "DIVORCE"}
GENDER_LABELS = {"F": "FEMALE", "M": "MALE"}
UNKNOWN_LABEL = "(unknown)"

_ASCII_WORD_PATTERN = rf"\A[{ascii_letters}]*\z"
_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"


def clean_text(text: ColumnOrName, *, remove_all: bool = False) -> Column:
    """Remove the first disallowed character, then trim leading spaces.

    Stored IDs depend on this behaviour (``ab-cd-ef`` becomes ``abcd-ef``), so removing all
    disallowed characters is opt-in via ``remove_all``.
    """
    if remove_all:
        return F.ltrim(F.regexp_replace(text, f"[^{ALLOWED_CHARACTERS}]+", ""))
    first_disallowed_pattern = f"^([{ALLOWED_CHARACTERS}]*+)(?s:.)"
    return F.ltrim(F.regexp_replace(text, first_disallowed_pattern, "$1"))


def capitalise_words(text: ColumnOrName) -> Column:
    """Lower-case the text, then raise each a-z that starts a word: ``Mary-Jane O'Neil``."""

    def capitalise(token: Column) -> Column:
        initial = F.translate(
            F.substring(token, 1, 1), ascii_lowercase, ascii_uppercase
        )
        return F.overlay(token, initial, 1)

    text = as_column(text)
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    capitalised_text = F.array_join(F.transform(tokens, capitalise), "")
    # Fast path: most names are a single ASCII word and need no tokenisation.
    capitalised_word = F.overlay(F.lower(text), F.upper(F.substring(text, 1, 1)), 1)
    return F.when(text.rlike(_ASCII_WORD_PATTERN), capitalised_word).otherwise(
        capitalised_text
    )


def full_name(
    first_name: ColumnOrName, last_name: ColumnOrName, separator: str = ""
) -> Column:
    """Capitalise and concatenate the first and last names, returning null if either is null.

    The inputs are checked first, so a null filter on the result does not need to build the name.
    """
    name = F.concat_ws(
        separator, capitalise_words(first_name), capitalise_words(last_name)
    )
    return F.when(F.isnotnull(first_name) & F.isnotnull(last_name), name)


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN_LABEL
) -> Column:
    """Map a code to its label by exact match. Null and unmapped codes return ``default``."""
    code = as_column(code)
    matches = [
        F.when(code == known_code, label) for known_code, label in labels.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def normalise_for_matching(text: ColumnOrName) -> Column:
    """Trim and lowercase text for matching, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
