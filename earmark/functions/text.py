"""Cleaning and tokenising free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points that Python treats as whitespace: Unicode's 25 plus four separators.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_RUN = r"[\p{IsWhite_Space}\x1C-\x1F]+"
_PRINTABLE_ASCII = r"\A[ -~]*\z"
_WORD = r"[\p{L}\p{N}]+"


def clean_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace to one space and trim; null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    # Fast path: most texts have nothing to collapse, and checking is much cheaper than replacing.
    is_normalised = text.rlike(_PRINTABLE_ASCII) & ~text.contains("  ")
    return F.trim(
        F.when(is_normalised, text).otherwise(
            F.regexp_replace(text, _WHITESPACE_RUN, " ")
        )
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def tokenise_words(text: Column | str) -> Column:
    """Return the lowercase alphanumeric tokens in order, keeping duplicates; never null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)


def has_words(text: Column | str) -> Column:
    """Return whether the text contains a word; much cheaper than :func:`tokenise_words`."""
    return F.regexp_like(text, F.lit(_WORD))


def issue_of(summary: Column | str) -> Column:
    """Normalise a summary's case, punctuation and spacing; empty if it has no words."""
    return F.concat_ws(" ", tokenise_words(summary))


def fingerprint(text: Column | str) -> Column:
    """Return the full text's 32-byte SHA-256 hash, to group equal texts without shuffling them."""
    return F.unhex(F.sha2(text, 256))
