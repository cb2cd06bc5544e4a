"""Checksum and format validators that filter out false positives in credential detection."""

from __future__ import annotations

import base64
import json
import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_CRC_DIGITS = 6

# The Bech32 alphabet and checksum generator, from BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_base62_crc32(token: str) -> bool:
    """Return whether a ``prefix_body`` token ends in the base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    checksum = 0
    for digit in body[-_CRC_DIGITS:]:
        checksum = checksum * len(_BASE62) + _BASE62.index(digit)
    return checksum == zlib.crc32(body[:-_CRC_DIGITS].encode())


def is_bech32(key: str) -> bool:
    """Return whether a Bech32-formatted string has a valid checksum."""
    prefix, _, digits = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(_BECH32.index, digits),
    ]
    remainder = 1
    for value in values:
        high_bits, low_bits = divmod(remainder, 1 << 25)
        remainder = low_bits << 5 | value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            if high_bits >> bit & 1:
                remainder ^= generator
    return remainder == 1


def has_signing_header(token: str) -> bool:
    """Return whether a JWT's header segment decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False
