"""Validate the checksums embedded in credential formats to distinguish real credentials from false positives."""

import hashlib
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_crc32(body: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the preceding characters."""
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(text: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(text, BASE58)
    data = bytes(len(text) - len(text.lstrip(BASE58[0]))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(text: str) -> bool:
    prefix, _, data = text.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def passes_luhn(text: str) -> bool:
    """Validate the Luhn checksum used by payment card numbers, ignoring non-digit characters."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(text: str, alphabet: str) -> int:
    number = 0
    for character in text:
        number = number * len(alphabet) + alphabet.index(character)
    return number
