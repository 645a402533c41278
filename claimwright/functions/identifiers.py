"""Provider identifier validation and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A National Provider Identifier is ten digits that pass the Luhn check with this issuer prefix prepended.
NPI_PATTERN = r"^[0-9]{10}\z"
NPI_PREFIX = "80840"


def _passes_luhn(digits: Column, length: int) -> Column:
    doubled = F.translate(digits, "0123456789", "0246813579")
    terms = (
        F.substring(doubled if offset % 2 else digits, length - offset, 1).try_cast(
            "int"
        )
        for offset in range(length)
    )
    return sum(terms) % 10 == 0


def npi_invalid_reason(npi: Column) -> Column:
    """Return the reason an NPI is invalid ('format' or 'check_digit'), or null if it is valid."""
    has_valid_checksum = _passes_luhn(
        F.concat(F.lit(NPI_PREFIX), npi), len(NPI_PREFIX) + 10
    )
    return F.when(~npi.rlike(NPI_PATTERN), "format").when(
        ~has_valid_checksum, "check_digit"
    )


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic 64-character SHA-256 key of the columns' values.

    Values are length-prefixed before hashing, which distinguishes null from an empty string and
    ('1-2', '3') from ('1', '2-3').
    """
    values = [F.col(column).cast("string") for column in columns]
    length_prefixed = [
        F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*length_prefixed), 256)
