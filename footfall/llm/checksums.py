"""Checksum and format validators that distinguish real credentials from false positives."""

import base64
import hashlib
import io
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients of the Bech32 checksum, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# Initial value and polynomial of the CRC-24 in OpenPGP ASCII armour, from RFC 4880.
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB
_DER_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six digits of ``prefix_digits`` are the Base62 CRC-32 of the others."""
    digits = token.rpartition("_")[2]
    return _decode_base_n(digits[-6:], BASE62) == zlib.crc32(digits[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    n_leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = number.to_bytes(n_leading_zeros + (number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Check the Bech32 checksum over the prefix before the last ``1`` and the digits after it."""
    prefix, _, digits = token.lower().rpartition("1")
    codes = prefix.encode()
    values = [
        *(c >> 5 for c in codes),
        0,
        *(c & 31 for c in codes),
        *map(BECH32.index, digits),
    ]
    remainder = 1
    for value in values:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_der_length(body: str) -> bool:
    """Check that the Base64 body is a single DER sequence whose length matches its header."""
    data = _decode_base64(_split_nonblank_lines(body))
    if len(data) < 2 or data[0] != _DER_SEQUENCE:
        return False
    n_length_bytes = max(data[1] - 128, 0)
    length = int.from_bytes(data[2 : 2 + n_length_bytes]) if n_length_bytes else data[1]
    return len(data) == 2 + n_length_bytes + length


def is_openssh_key(body: str) -> bool:
    """Check that the Base64 body is a complete key, with equal check integers unless encrypted."""
    stream = io.BytesIO(_decode_base64(_split_nonblank_lines(body)))

    def read_uint32() -> int:
        return int.from_bytes(stream.read(4))

    def read_field() -> bytes:
        length = read_uint32()
        content = stream.read(length)
        return content if len(content) == length else b""

    if stream.read(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return False
    cipher = read_field()
    _ = read_field()
    _ = read_field()
    n_keys = read_uint32()
    _ = read_field()
    private = read_field()
    return (
        n_keys == 1
        and len(private) > 8
        and (cipher != b"none" or private[:4] == private[4:8])
    )


def has_armour_checksum(body: str) -> bool:
    """Check that OpenPGP armour ends with ``=`` and the CRC-24 of its data, excluding headers."""
    lines = [line for line in _split_nonblank_lines(body) if ":" not in line]
    data = _decode_base64(lines[:-1])
    return (
        bool(data)
        and lines[-1] == "=" + base64.b64encode(crc24(data).to_bytes(3)).decode()
    )


def crc24(data: bytes) -> int:
    """Compute the CRC-24 checksum used by OpenPGP ASCII armour."""
    remainder = _CRC24_START
    for byte in data:
        remainder ^= byte << 16
        for _ in range(8):
            remainder = remainder << 1 ^ _CRC24_POLYNOMIAL * (remainder >> 23)
    return remainder


def _split_nonblank_lines(body: str) -> list[str]:
    """Return the stripped, non-blank lines. Line breaks may be escaped, as in a JSON string."""
    unescaped = body.replace("\\n", "\n").replace("\\r", "\n")
    return [line for line in map(str.strip, unescaped.splitlines()) if line]


def _decode_base64(lines: list[str]) -> bytes:
    """Decode Base64 lines, returning empty bytes if they are invalid."""
    try:
        return base64.b64decode("".join(lines))
    except ValueError:
        return b""


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
