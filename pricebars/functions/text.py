"""Text rules of the loader: missing-value spellings, names, currencies, headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing, matched exactly (the default missing-value
# spellings of the pandas CSV reader, which the loader relied on).
MISSING_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Canonical column names of a price file, in the order the raw table uses.
PRICE_FIELDS = ("date", "open", "high", "low", "close", "volume", "currency")
# Extra columns that some files carry; they take part in de-duplication.
EXTRA_FIELDS = ("marketcap",)
LANDED_FIELDS = PRICE_FIELDS + EXTRA_FIELDS

# White space as Python's str.isspace() defines it (what str.strip() and re's
# \s remove): ASCII controls tab to carriage return, the file/group/record/unit
# separators, space, next line, no-break space and the Unicode space separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as the start of a Java regex character class (\x{..} escapes).
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE)


def missing_to_null(field: Column) -> Column:
    """NULL when the text is one of the missing-value spellings, else the text."""
    return F.when(field.isin(*MISSING_VALUES), F.lit(None).cast("string")).otherwise(field)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, tabs included.

    Spark's one-argument ``trim`` removes only spaces.
    """
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_currency(currency: Column) -> Column:
    """Upper-case and strip a currency code; NULL stays NULL."""
    return strip_ws(F.upper(currency))


def normalize_token_name(name: Column) -> Column:
    """Replace each run of white space or hyphens with one '_'; case is kept."""
    return F.regexp_replace(name, _WS_CLASS + "\\-]+", "_")


def file_base_name(path: Column) -> Column:
    """The last path component."""
    return F.substring_index(path, "/", -1)


def token_from_path(path: Column) -> Column:
    """File name less its '.csv' suffix, before white space and hyphens are merged."""
    return F.regexp_replace(file_base_name(path), r"\.csv$", "")


def readable_path(path: Column, folder: str) -> Column:
    """True for a '*.csv' file directly inside ``folder`` (a leading '_' is allowed).

    ``folder`` is the relative landing folder, for example ``prices``; paths in
    subfolders and other suffixes are not read by a folder load.
    """
    prefix = folder.rstrip("/") + "/"
    return path.startswith(prefix) & path.endswith(".csv") & ~F.substring(path, len(prefix) + 1, 1 << 20).contains("/")


def skip_reason(path: Column, folder: str) -> Column:
    """Why a folder load does not read ``path``: 'subfolder', 'not_csv' or NULL."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 20)
    return (
        F.when(~path.startswith(prefix) | rest.contains("/"), F.lit("subfolder"))
        .when(~path.endswith(".csv"), F.lit("not_csv"))
    )


def header_names(header: Column) -> Column:
    """A header line split on ',' with each name lower-cased and stripped."""
    return F.transform(F.split(header, ",", -1), lambda name: strip_ws(F.lower(name)))
