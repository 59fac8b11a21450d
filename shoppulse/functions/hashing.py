"""Hash function that maps a visitor ID to a bitmap position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of the polynomial hash over an ID's characters, and the default hash width in bits.
POSITION_BASE = 31
POSITION_BITS = 29

MAX_POSITION_BITS = 31
_MAX_ID_LENGTH = len(str(-(2**63)))
_HALF_ID_LENGTH = _MAX_ID_LENGTH // 2


def bitmap_position(id_column: str, bits: int = POSITION_BITS) -> Column:
    """Return the base-31 polynomial hash of an ID's decimal string, modulo 2^bits.

    A per-character loop would run in interpreted mode for every row. Since a digit's ASCII code is
    that of '0' plus its value, the hash equals that of an all-zero string of the same length and
    sign, plus the digits read as a base-31 number. The digits are converted in two halves to avoid
    64-bit overflow.
    """
    if not 1 <= bits <= MAX_POSITION_BITS:
        raise ValueError(f"bits must be from 1 to {MAX_POSITION_BITS}, got {bits}")
    modulus = 2**bits

    def hash_zero_strings(sign: str) -> Column:
        zero_strings = (
            sign.ljust(length, "0") for length in range(1, _MAX_ID_LENGTH + 1)
        )
        return F.lit([_polynomial_hash(text) % modulus for text in zero_strings])

    def hash_digits(number: Column) -> Column:
        return (
            F.conv(F.abs(number).cast("string"), POSITION_BASE, 10).cast("long")
            % modulus
        )

    number = F.col(id_column)
    zero_hashes = F.when(number < 0, hash_zero_strings("-")).otherwise(
        hash_zero_strings("")
    )
    zero_hash = F.element_at(zero_hashes, F.length(number.cast("string")))
    low_hash = hash_digits(number % 10**_HALF_ID_LENGTH)
    high_hash = hash_digits(F.call_function("div", number, F.lit(10**_HALF_ID_LENGTH)))
    return (
        (
            zero_hash
            + low_hash
            + high_hash * pow(POSITION_BASE, _HALF_ID_LENGTH, modulus)
        )
        % modulus
    ).alias("position")


def _polynomial_hash(text: str) -> int:
    return sum(
        ord(char) * POSITION_BASE**power for power, char in enumerate(reversed(text))
    )
