"""Compare, split and search free text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from tenderscreen.functions.columns import ColumnOrName, as_column, is_true

# Legal form abbreviations, which do not help identify a company.
LEGAL_FORMS = ("ооо", "ао", "пао", "ип")


def collapse_spaces(column: ColumnOrName) -> Column:
    """Trim the string and collapse consecutive spaces, preserving case."""
    return regexp_replace(trim(column), " {2,}", " ")


def normalize_for_comparison(column: ColumnOrName) -> Column:
    """Normalize a registry value for comparison across sources; empty strings become null."""
    return nullif(lower(collapse_spaces(column)), lit(""))


def normalize_for_search(column: ColumnOrName) -> Column:
    """Lowercase the text and collapse each run of Unicode whitespace to one space."""
    return regexp_replace(lower(column), r"(?U)\s+", " ")


def contains_any(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Check whether text from :func:`normalize_for_search` contains any term; false for null."""
    conditions = [as_column(text).contains(term.lower()) for term in terms]
    return is_true(reduce(or_, conditions, lit(False)))


def find_terms(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Return distinct terms found in :func:`normalize_for_search` output, in code point order."""
    search_terms = sorted({term.lower() for term in terms})
    matches = array(
        *[when(as_column(text).contains(term), term) for term in search_terms]
    )
    return array_compact(matches.cast("array<string>"))


def fragments(body: ColumnOrName) -> Column:
    """Return the distinct non-empty lines of a document after normalizing case and whitespace."""
    lines = split(trim(regexp_replace(lower(body), r"(?U)[\s&&[^\n]]+", " ")), " ?\n ?")
    return array_distinct(array_remove(coalesce(lines, array()), ""))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters and decimal digits)."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(words, lambda word: lower(word))


def name_words(name: ColumnOrName) -> Column:
    """Tokenize a company name into lowercase words, excluding its legal form."""
    return F.filter(extract_words(name), lambda word: ~word.isin(*LEGAL_FORMS))


def is_allowed_url(url: ColumnOrName, hosts: Iterable[str]) -> Column:
    """Check whether an HTTP(S) URL's host is exactly one of ``hosts``, with no port or username."""
    return is_true(regexp_extract(url, r"\A(?i:https?)://([^/?#]+)", 1).isin(*hosts))


def ipv4_subnet(ip: ColumnOrName) -> Column:
    """Return the first three octets of an IPv4 address; null for any other input."""
    return nullif(
        regexp_extract(ip, r"\A([0-9]+\.[0-9]+\.[0-9]+)\.[0-9]+\z", 1), lit("")
    )
