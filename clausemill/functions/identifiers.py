"""Derive identifiers and file metadata from archive paths: `<folder_cik>/<filing_id>/<file_name>`.

A CIK identifies a company. A filing is keyed by its accession number: a ten-digit filing agent ID, a
two-digit year and a six-digit serial number. Arguments default to the archive's column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    endswith,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    rlike,
    struct,
    substring_index,
    upper,
    when,
)

from clausemill.functions.expressions import first_true, null_if_empty
from clausemill.functions.text import replace
from clausemill.vocabulary import UNKNOWN

FILE_KEY = ("folder_cik", "filing_id", "file_name")
MATERIAL_CONTRACT_EXHIBIT = 10

_ACCESSION = r"\A([0-9]{10})([0-9]{2})([0-9]{6})\z"
_DOCUMENT_NAME = r"\A([0-9]{4})-\(([^)]+)\)"


def strip_hyphens(identifier: Column | str) -> Column:
    """Remove hyphens for comparison, since accession numbers appear both with and without them."""
    return replace(identifier, "-", "")


def strip_leading_zeros(cik: Column | str = "folder_cik") -> Column:
    """Remove leading zeros from a CIK."""
    return ltrim(cik, lit("0"))


def parse_cik(text: Column | str) -> Column:
    """Return the unpadded CIK, or null unless the text is all digits with a positive value."""
    return null_if_empty(regexp_extract(text, r"\A0*([1-9][0-9]*)\z", 1))


def is_firm_folder(folder_cik: Column | str = "folder_cik") -> Column:
    """Check whether the folder name consists only of ASCII digits."""
    return rlike(folder_cik, lit(r"\A[0-9]+\z"))


def is_listed(
    folder_cik: Column | str = "folder_cik", file_name: Column | str = "file_name"
) -> Column:
    """Check whether this is a '.htm' or '.txt' file directly inside a filing folder under a firm folder."""
    return is_firm_folder(folder_cik) & rlike(file_name, lit(r"\A[^/]*\.(?:htm|txt)\z"))


def is_main_form(file_name: Column | str = "file_name") -> Column:
    """Check whether the file is the 8-K form itself rather than one of its exhibits."""
    return rlike(file_name, lit(r"(?i)\(8-K(?:/A)?\)"))


def is_envelope_copy(
    filing_id: Column | str = "filing_id", file_name: Column | str = "file_name"
) -> Column:
    """Check whether the file stem matches the filing ID, which indicates a copy of the full submission."""
    return strip_hyphens(stem(file_name)) == strip_hyphens(filing_id)


def is_exhibit(
    folder_cik: Column | str = "folder_cik",
    filing_id: Column | str = "filing_id",
    file_name: Column | str = "file_name",
) -> Column:
    """Check whether the file passes `is_listed` and is neither a main form nor an envelope copy."""
    return is_listed(folder_cik, file_name) & ~(
        is_main_form(file_name) | is_envelope_copy(filing_id, file_name)
    )


def file_role(
    filing_id: Column | str = "filing_id", file_name: Column | str = "file_name"
) -> Column:
    """Classify a listed file as 'main_form', 'envelope_copy' or 'exhibit'."""
    roles = {
        "main_form": is_main_form(file_name),
        "envelope_copy": is_envelope_copy(filing_id, file_name),
    }
    return first_true(roles, otherwise="exhibit")


def is_plain_text(file_name: Column | str = "file_name") -> Column:
    """Check whether the file has a '.txt' extension."""
    return endswith(file_name, lit(".txt"))


def stem(file_name: Column | str) -> Column:
    """Return the file name without its extension."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def file_format(file_name: Column | str = "file_name") -> Column:
    """Return the lowercased file extension, or null if the name has no period."""
    return when(
        contains(file_name, lit(".")), lower(substring_index(file_name, ".", -1))
    )


def file_path() -> Column:
    """Build the `path` column, relative to the archive root."""
    return concat_ws("/", *FILE_KEY).alias("path")


def contract_id(
    filing_id: Column | str = "filing_id", file_name: Column | str = "file_name"
) -> Column:
    """Concatenate the filing ID and file name with an underscore."""
    return concat_ws("_", filing_id, file_name)


def archive_order(
    filing_id: Column | str = "filing_id", file_name: Column | str = "file_name"
) -> Column:
    """Build the sort key for deduplication: filing ID, then '.htm' before '.txt', then file name."""
    return struct(filing_id, is_plain_text(file_name).alias("is_plain_text"), file_name)


def accession(filing_id: Column | str = "filing_id") -> Column:
    """Return the accession number in hyphenated 10-2-6 format, or null unless the filing ID has 18 digits."""
    digits = strip_hyphens(filing_id)
    return when(
        digits.rlike(_ACCESSION), regexp_replace(digits, _ACCESSION, "$1-$2-$3")
    )


def filing_year(filing_id: Column | str = "filing_id") -> Column:
    """Return the accession number's two-digit year plus 2000, or null unless the filing ID has 18 digits."""
    return (
        regexp_extract(strip_hyphens(filing_id), _ACCESSION, 2).try_cast("int") + 2000
    )


def filing_period(filing_id: Column | str = "filing_id") -> Column:
    """Return the filing year as a string, or 'unknown'."""
    return coalesce(filing_year(filing_id).cast("string"), lit(UNKNOWN))


def filing_serial(filing_id: Column | str = "filing_id") -> Column:
    """Extract the serial from the accession number, or null unless the filing ID has 18 digits."""
    return regexp_extract(strip_hyphens(filing_id), _ACCESSION, 3).try_cast("int")


def accession_in_path(path: Column | str) -> Column:
    """Extract the accession number from a submission path: the last segment without '.txt'."""
    return regexp_replace(substring_index(path, "/", -1), r"\.txt\z", "")


def document_sequence(file_name: Column | str = "file_name") -> Column:
    """Extract the sequence number (2 for '0002-(EX-10.1)_loan.htm'), or null for other name formats."""
    return regexp_extract(file_name, _DOCUMENT_NAME, 1).try_cast("int")


def document_type(file_name: Column | str = "file_name") -> Column:
    """Extract the uppercased type ('EX-10.1' for '0002-(EX-10.1)_loan.htm'), or null for other name formats."""
    return null_if_empty(upper(regexp_extract(file_name, _DOCUMENT_NAME, 2)))


def exhibit_number(file_name: Column | str = "file_name") -> Column:
    """Extract the exhibit number (10 for '0002-(EX-10.1)_loan.htm'), or null if not a numbered exhibit."""
    return regexp_extract(
        document_type(file_name), r"\AEX-([0-9]{1,4})(?![0-9])", 1
    ).try_cast("int")


def is_material_contract(file_name: Column | str = "file_name") -> Column:
    """Check whether the file is an Exhibit 10, the number used for material contracts."""
    return exhibit_number(file_name).eqNullSafe(MATERIAL_CONTRACT_EXHIBIT)
