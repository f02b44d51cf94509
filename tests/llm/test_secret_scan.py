"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import re
import textwrap
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialmart.llm import queries
from dialmart.llm.key_formats import private_key_kind
from dialmart.llm.secret_scan import PLAIN_KINDS, find_secrets, scan_secrets
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    create_texts_df,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

random_bytes = Random(1).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", header: str = "") -> str:
    return f"-----BEGIN {label}-----\n{header}{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2 = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(130)) for _ in range(8)),
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(5))
    ),
    "ec_key": encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(32))),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(0x30, PBES2, encode_der(4, random_bytes(96))),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_fields(
        encode_ssh_fields(b"ssh-ed25519", random_bytes(32)), random_bytes(136)
    ),
}
PLAIN_FRAGMENTS = [
    *"Token API_KEY passwd ſecret = : \" ' AKIA x é 😀".split(),
    *(" ", "\n", "ABCDEF12", "0123abcd" * 2),
]


def plain_secrets(text: str) -> list[tuple]:
    """Find all matches of each secret pattern, then filter them by minimum length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = ((assignment_pattern, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32))
    secrets = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(
            ("assign", "access", "hex"), rules, strict=True
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def find_validated_secrets(text: str) -> list[tuple]:
    return [secret for secret in find_secrets(text) if secret.kind not in PLAIN_KINDS]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_key_in_every_encoding(kind):
    key = KEYS[kind]
    for encoded in (
        encode_pem(key),
        encode_pem(key).replace("\n", "\\n"),
        encode_base64(key),
        textwrap.fill(encode_base64(key), 64),
        key.hex().upper(),
        encode_base64(encode_pem(key).encode()),
    ):
        assert find_validated_secrets(f"é😀 {encoded} and more") == [
            (kind, 3, 3 + len(encoded))
        ]


@pytest.mark.parametrize("kind", KEYS)
def test_ignores_truncated_key(kind):
    assert find_validated_secrets(encode_pem(KEYS[kind][:-3])) == []


def test_encrypted_key_requires_complete_cipher_blocks():
    header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'A1' * 16}\n\n"
    assert (
        find_validated_secrets(encode_pem(random_bytes(320), header=header))[0].kind
        == "encrypted_key"
    )
    assert find_validated_secrets(encode_pem(random_bytes(321), header=header)) == []


def test_jwt_requires_valid_header_and_signature_length():
    valid_jwt = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    assert find_validated_secrets(f"Bearer {valid_jwt}.") == [
        ("signed_token", 7, 7 + len(valid_jwt))
    ]
    for header, signature_length in (
        ({"alg": "none"}, 32),
        ({"alg": "RS256"}, 32),
        ({"alg": [1, 2]}, 64),
    ):
        assert find_validated_secrets(make_jwt(header, signature_length)) == []


def test_ignores_public_keys_and_random_data():
    public_key = encode_pem(
        encode_der(0x30, ED25519, encode_der(3, random_bytes(33))), "PUBLIC KEY"
    )
    blobs = " ".join(
        encode_base64(b"\x30" + random_bytes(size)) for size in range(40, 2000)
    )
    assert (
        find_validated_secrets(f"{public_key} {blobs} {random_bytes(64).hex()}") == []
    )


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *KEYS,
    )


def test_plain_secrets_match_reference_patterns(spark):
    rng = Random(2)
    texts = ["".join(rng.choices(PLAIN_FRAGMENTS, k=30)) for _ in range(3000)]
    secrets_by_id = collect_by_id(
        scan_secrets(create_texts_df(spark, texts)), "secrets"
    )
    assert secrets_by_id == dict(enumerate(map(plain_secrets, texts)))
    assert {
        secret.kind for secrets in secrets_by_id.values() for secret in secrets
    } == set(PLAIN_KINDS)


def test_handles_edge_case_rows(spark):
    adversarial_text = (
        "-----BEGIN A-----" * 20_000 + "ey" * 200_000 + " token" + " " * 200_000
    )
    rows = [
        (1, None),
        (2, ""),
        *[(None, "secret=12345678")] * 2,
        (3, adversarial_text + "=12345678"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA))
    assert collect_rows(scan_secrets(docs)) == [
        *[(None, [("assign", 0, 15)])] * 2,
        (1, []),
        (2, []),
        (3, [("assign", adversarial_text.index("token"), len(adversarial_text) + 9)]),
    ]
    assert scan_secrets(docs.limit(0)).isEmpty()


def test_query_lists_and_hashes_secret_spans(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        secrets = plain_secrets(text)
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = [sum(secret[0] == kind for secret in secrets) for kind in PLAIN_KINDS]
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert collect_rows(queries.secret_scan(spark, sample_dir)) == expected
