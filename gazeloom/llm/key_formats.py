"""Structure-based detection of private keys and signed tokens. Public keys and certificates are ignored."""

from __future__ import annotations

import base64
import json
import re

# Patterns matching the sequence of ASN.1 field tags in each private key structure.
_DER_KEY_PATTERNS = {
    "rsa_private_key": re.compile(rb"\x02{9}\x30?"),  # RFC 8017
    "dsa_private_key": re.compile(rb"\x02{6}"),
    "ec_private_key": re.compile(rb"\x02\x04\xa0?\xa1?"),  # RFC 5915
    "pkcs8_private_key": re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"),  # RFC 5958
}
_SEQUENCE = 0x30
_OBJECT_ID = 0x06
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes for each JWT algorithm (RFC 7518, RFC 8037, RFC 8812).
_RSA_SIZES = range(128, 2049, 64)
_SIGNATURE_SIZES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}{bits}": _RSA_SIZES
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes for malformed input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def is_signed_jwt(token: str) -> bool:
    """Return whether a three-part token has a JSON header, a payload and a valid signature length for its ``alg``."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if the whole of ``data`` encodes a private key, otherwise ``None``."""
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def _read_bytes(data: bytes, start: int, size: int) -> tuple[bytes, int]:
    if start + size > len(data):
        raise ValueError("A length reaches past the end of what contains it.")
    return data[start : start + size], start + size


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER values into (tag, content) pairs. Values must fill their container exactly at every nesting level."""
    fields, offset = [], 0
    while offset < len(data):
        (tag, size), offset = _read_bytes(data, offset, 2)
        if size == 0x80 or depth > _MAX_DEPTH:
            raise ValueError("Keys have definite lengths and shallow nesting.")
        if size > 0x80:
            length_bytes, offset = _read_bytes(data, offset, size - 0x80)
            size = int.from_bytes(length_bytes)
        content, offset = _read_bytes(data, offset, size)
        if tag & _CONSTRUCTED:
            _parse_der_fields(content, depth + 1)
        fields.append((tag, content))
    return fields


def _detect_der_key_type(data: bytes) -> str | None:
    if not data or data[0] != _SEQUENCE:
        return None
    [(_, body)] = _parse_der_fields(data)
    fields = _parse_der_fields(body)
    tags = bytes(tag for tag, _ in fields)
    if tags == b"\x30\x04":
        (tag, oid), *_ = _parse_der_fields(fields[0][1])
        return (
            "encrypted_private_key"
            if tag == _OBJECT_ID and oid.startswith(_PBE_OID_PREFIXES)
            else None
        )
    key_type = next(
        (
            key_type
            for key_type, pattern in _DER_KEY_PATTERNS.items()
            if pattern.fullmatch(tags)
        ),
        None,
    )
    return key_type if key_type and fields[0][1] in (b"\0", b"\1") else None


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Detect the OpenSSH key layout: cipher, KDF name and options, key count, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            length_bytes, offset = _read_bytes(data, offset, 4)
            _, offset = _read_bytes(data, offset, int.from_bytes(length_bytes))
        return offset

    n_keys, offset = _read_bytes(data, skip_strings(len(_OPENSSH_MAGIC), 3), 4)
    return (
        "openssh_private_key"
        if skip_strings(offset, int.from_bytes(n_keys) + 1) == len(data)
        else None
    )
