"""Test structural validation for secret scanning. All keys, tokens and passwords here are synthetic."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazeloom.llm.key_formats import detect_private_key_type
from tests.llm.made_up import documents

RANDOM_BYTES = random.Random(0).randbytes(256)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def armoured(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_size],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


CURVE_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:65])] * 8
    ),
    "dsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:64])] * 5
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        CURVE_IDENTIFIER,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(b"key", RANDOM_BYTES),
}
ENCODINGS = [
    b64,
    armoured,
    bytes.hex,
    lambda key: key.hex().upper(),
    lambda key: armoured(key, "\\n"),
    lambda key: "\r\n".join(textwrap.wrap(b64(key), 76)),
    lambda key: b64(armoured(key).encode()),
]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 47), st.binary(max_size=4))
def test_parser_handles_corrupted_keys(key, offset, replacement):
    assert detect_private_key_type(key[:offset] + replacement + key[offset + 2 :]) in (
        None,
        *KEYS,
    )
