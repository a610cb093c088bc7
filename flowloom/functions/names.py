"""Column expressions for network names and institution labels.

A label is `<country>.<name>`, as in `au.Marrowick University`. Several AS numbers can share one.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    substr,
    substring,
    when,
)

from flowloom.settings import HOME_COUNTRIES, OTHER_REGION, REGIONS, RESEARCH_KEYWORDS

# Matches the registry handle that prefixes an owner's name, as in "EXAMPLE-AS - Example Ltd".
HANDLE_PATTERN = "^[A-Z][A-Z-]+ -? ?"

# Placeholders for missing names and countries.
NO_NAME = "nan"
NO_COUNTRY = "__"


def name_or_placeholder(name: Column) -> Column:
    return when(name != "", name).otherwise(NO_NAME)


def strip_handle(name: Column) -> Column:
    """Remove one leading registry handle, unless it contains a digit."""
    return regexp_replace(name, HANDLE_PATTERN, "")


def contains_any(name: Column, keywords: Sequence[str]) -> Column:
    """Check whether the name contains any keyword (case-insensitive for ASCII only)."""
    if not keywords:
        return lit(False)
    return name.rlike("(?i)" + "|".join(map(re.escape, keywords)))


def contains_at_word_start(name: Column, keyword: str) -> Column:
    """Check for an occurrence of the keyword that is not preceded by an ASCII letter."""
    return name.rlike(f"(?i)(?<![a-z]){re.escape(keyword)}")


def research_flag(name: Column, keywords: Sequence[str] = RESEARCH_KEYWORDS) -> Column:
    return when(contains_any(name, keywords), "Y").otherwise("N")


def country_prefix(country_code: Column) -> Column:
    return coalesce(lower(country_code), lit(NO_COUNTRY))


def institution_label(country_code: Column, as_name: Column) -> Column:
    """Build the label for a cleaned name, stripping another handle since some names have two."""
    return concat(country_prefix(country_code), lit("."), strip_handle(as_name))


def label_country(label: Column) -> Column:
    return substring(label, 1, 2)


def label_name(label: Column) -> Column:
    """Extract the name after the country prefix, by position because names can contain dots."""
    return substr(label, lit(4))


def home_first_key(label: Column, home: Sequence[str] = HOME_COUNTRIES) -> Column:
    """Return a sort key that orders labels by country, with home countries first."""
    country = label_country(label)
    home_codes = [variant for code in home for variant in (code.upper(), code.lower())]
    return concat(when(country.isin(home_codes), "aa:").otherwise("bb:"), country)


def region(
    country_code: Column, regions: Mapping[str, Sequence[str]] = REGIONS
) -> Column:
    country = lower(country_code)
    matches = [when(country.isin(list(codes)), name) for name, codes in regions.items()]
    return coalesce(*matches, lit(OTHER_REGION))
