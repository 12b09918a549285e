"""Parse raw feed text into typed values. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unanchored pattern for a well-formed CVE id.
CVE_ID_PATTERN = "CVE-[0-9]{4}-[0-9]{4,}"

# Unicode hyphen lookalikes: U+2010 to U+2015 and the minus sign.
_DASHES = "‐‑‒–—―−"

# These end in \z because $ would also match before a trailing line feed.
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_NUMBER = (
    r"(?i)^\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|infinity)|nan)\s*+\z"
)

# Used to recover ids and dates from common formatting errors in the feeds.
_FULLWIDTH_DIGITS = "０１２３４５６７８９"
_LOOSE_CVE_ID = r"^[^A-Z0-9]*(?:CVE)?[^A-Z0-9]*(\d{4})[^A-Z0-9]+(\d{4,})[^A-Z0-9]*\z"
_YEAR_FIRST_DATE = r"(?s)^\s*(\d{4})-(\d\d?)-(\d\d?)(?:[T\s].*)?\z"
_MONTH_FIRST_DATE = r"^\s*(\d\d?)/(\d\d?)/(\d{4})\s*\z"


def clean_text(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def normalize_cve_id(text: Column) -> Column:
    """Trim and uppercase an id and convert Unicode dashes to hyphens; return null if blank.

    Malformed ids are not repaired: the data quality rules validate them downstream.
    """
    trimmed = F.trim(text)
    # translate is the expensive step, so skip it for ASCII text, which has no Unicode dashes.
    is_ascii = F.octet_length(text) == F.length(text)
    hyphenated = F.translate(trimmed, _DASHES, "-" * len(_DASHES))
    return F.when(
        trimmed != "", F.upper(F.when(is_ascii, trimmed).otherwise(hyphenated))
    )


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. A cast alone would accept padding and time components."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def repair_cve_id(cve_id: Column) -> Column:
    """Repair incorrect separators, padding and full-width digits in a normalized CVE id."""
    return _replace_or_null(
        F.translate(cve_id, _FULLWIDTH_DIGITS, "0123456789"), _LOOSE_CVE_ID, "CVE-$1-$2"
    )


def parse_date_lenient(text: Column) -> Column:
    """Parse a date, allowing padding, single-digit fields, a time component or month/day/year."""
    year_first = _replace_or_null(text, _YEAR_FIRST_DATE, "$1-$2-$3")
    return F.coalesce(
        year_first, _replace_or_null(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    ).try_cast("date")


def is_ambiguous_date(text: Column) -> Column:
    """Return whether MM/dd/yyyy and dd/MM/yyyy give two different dates, as for 03/04/2025."""
    month, day = (
        F.regexp_extract(text, _MONTH_FIRST_DATE, group).try_cast("int")
        for group in (1, 2)
    )
    return ((month != day) & (F.greatest(month, day) <= 12)).eqNullSafe(True)


def _replace_or_null(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity. A cast alone would accept "1d"."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_flag(text: Column, true_word: str) -> Column:
    """Return whether the trimmed, lowercased text equals ``true_word``, preserving nulls."""
    return F.lower(F.trim(text)) == true_word


def parse_list(text: Column) -> Column:
    """Split comma-separated text into non-empty items, in order; null returns an empty array."""
    return F.coalesce(F.array_remove(F.split(text, r"\s*,\s*"), ""), F.array())


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
