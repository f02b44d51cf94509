"""Distinguish private keys and signed tokens from other encoded data by parsing their structure."""

import base64
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Object identifiers of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MIN_KEY_BYTES = 16

# Minimum signature length, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES256K": 64,
    "ES384": 96,
    "ES512": 132,
    "EdDSA": 64,
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), 128),
}

_WHITESPACE_AND_PADDING = re.compile(r"\\[nr]|[\s=]")


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe Base64, returning empty bytes if the input is invalid.

    Padding, whitespace and escaped line breaks are ignored.
    """
    chars = _WHITESPACE_AND_PADDING.sub("", encoded)
    chars = chars[:-1] if len(chars) % 4 == 1 else chars
    try:
        return base64.b64decode(chars + "=" * (-len(chars) % 4), b"-_", validate=True)
    except ValueError:
        return b""


def private_key_kind(data: bytes) -> str | None:
    """Return the type of private key at the start of ``data``, if its nested lengths are valid.

    Public keys and certificates are not secrets, so they return None.
    """
    try:
        return (
            _openssh_kind(data) if data.startswith(_OPENSSH_MAGIC) else _der_kind(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the header names a known algorithm and the signature is long enough for it."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) >= _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _der_kind(data: bytes) -> str | None:
    tag, body, _ = _read_der_element(data, 0)
    if tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_elements(body), strict=True)
    has_version = tags[0] == _INTEGER and values[0] in (b"\0", b"\1")
    if max(map(len, values)) < _MIN_KEY_BYTES:
        return None
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if has_version and tags[1] == _OCTETS:
        return "ec_key"
    if has_version and tags[1:3] == (_SEQUENCE, _OCTETS) and _algorithm_oid(values[1]):
        return "pkcs8_key" if _parse_der_elements(values[2]) else None
    if tags == (_SEQUENCE, _OCTETS) and _algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _algorithm_oid(identifier: bytes) -> bytes:
    tag, value = _parse_der_elements(identifier)[0]
    return value if tag == _OBJECT_ID else b""


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into DER (tag, value) pairs."""
    elements, offset = [], 0
    while offset < len(data):
        tag, value, offset = _read_der_element(data, offset)
        elements.append((tag, value))
    return elements


def _read_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    tag = data[offset]
    length = data[offset + 1]
    start = offset + 2
    if length & 0x80:
        num_octets = length & 0x7F
        length = int.from_bytes(_read_exact(data, start, num_octets))
        start = start + num_octets
    return tag, _read_exact(data, start, length), start + length


def _openssh_kind(data: bytes) -> str | None:
    offset = len(_OPENSSH_MAGIC)
    for _field in ("cipher", "key derivation", "its options"):
        _, offset = _read_ssh_string(data, offset)
    num_keys = int.from_bytes(_read_exact(data, offset, 4))
    public_key, offset = _read_ssh_string(data, offset + 4)
    private_key, _ = _read_ssh_string(data, offset)
    algorithm, _ = _read_ssh_string(public_key, 0)
    is_valid = num_keys == 1 and algorithm and len(private_key) >= _MIN_KEY_BYTES
    return "openssh_key" if is_valid else None


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length = int.from_bytes(_read_exact(data, offset, 4))
    return _read_exact(data, offset + 4, length), offset + 4 + length


def _read_exact(data: bytes, start: int, length: int) -> bytes:
    if start + length > len(data):
        raise ValueError("a length runs past the end of its container")
    return data[start : start + length]
