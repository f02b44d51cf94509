"""Secret detection using three plain regex patterns and structural validation of encoded keys.

The plain kinds are reported without further validation:

- ``assign``: a password, secret, token or API key set to a value of eight or more characters;
- ``access``: ``AKIA`` followed by twelve or more uppercase letters or digits;
- ``hex``: 32 or more lowercase hexadecimal digits.

Other encoded data is only a candidate. It is decoded, and reported if it parses as a private key
(``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``openssh_key``), as a
``signed_token``, or as text containing one of these. Digests, images and certificates fail this
validation.

Spans are zero-based code point offsets with an exclusive end. Spans of different kinds may overlap.
Null or empty text has no spans. Each row is scanned in full and independently, without a shuffle,
regardless of its id and other columns. Empty input produces empty output.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialmart.llm.key_formats import decode_base64, is_signed_token, private_key_kind
from dialmart.llm.runtime import select_columns, apply_text_udf

PLAIN_KINDS = ("assign", "access", "hex")
MIN_VALUE_LENGTH = 8

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]|-(?!-))*+)-----END \1-----"
)
_CIPHER_HEADER = re.compile(
    r"Proc-Type: 4,ENCRYPTED(?:\s|\\[nr])+DEK-Info: [\w-]+,[0-9A-F]{16,}"
)
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{40,})", re.ASCII)
_ANY_HEX = re.compile("(?:[0-9A-Fa-f]{2}){32,}")
# Matches line-wrapped base64 or a single unwrapped run.
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{64,76}\r?\n)+[A-Za-z0-9+/]+=*|[\w+/-]{44,}=*", re.ASCII
)
# Prefilter: every secret contains a match, and Arrow rules out texts much faster than Python.
_ANY_CANDIDATE = rf"(?i:{_SECRET_KEYWORDS})|AKIA|-----BEGIN|[\w+/-]{{32}}"

_CIPHER_BLOCK_BYTES = 8
_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``)."""
    secrets = apply_text_udf(
        docs.sparkSession,
        _scan_batch,
        "array<struct<kind string, start long, end long>>",
    )
    return select_columns(docs, "doc_id", "text").select(
        "doc_id", secrets.alias("secrets")
    )


def find_secrets(text: str) -> list[Secret]:
    """Return the secrets in ``text`` sorted by start. Ties put ``PLAIN_KINDS`` first, in order."""
    return sorted(
        [*_find_plain_secrets(text), *_find_validated_secrets(text)],
        key=lambda secret: secret.start,
    )


def _scan_batch(texts: pa.Array) -> pa.Array:
    rows = zip(
        texts, pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist(), strict=True
    )
    return pa.array(
        [
            find_secrets(text.as_py()) if has_candidate else []
            for text, has_candidate in rows
        ],
        _SECRETS_TYPE,
    )


def _find_plain_secrets(text: str) -> Iterator[Secret]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= MIN_VALUE_LENGTH:
            yield Secret("assign", *match.span())
    yield from (Secret("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (Secret("hex", *match.span()) for match in _HEX.finditer(text))


def _find_validated_secrets(text: str) -> Iterator[Secret]:
    """Yield PEM keys, including their delimiters, and encoded secrets in the remaining text."""
    start = 0
    for match in _PEM_BLOCK.finditer(text):
        if kind := _pem_key_kind(match[2]):
            yield from _find_non_pem_secrets(text, start, match.start())
            yield Secret(kind, *match.span())
            start = match.end()
    yield from _find_non_pem_secrets(text, start, len(text))


def _pem_key_kind(body: str) -> str | None:
    if header := _CIPHER_HEADER.search(body):
        n_blocks, remainder = divmod(
            len(decode_base64(body[header.end() :])), _CIPHER_BLOCK_BYTES
        )
        return "encrypted_key" if n_blocks > 1 and not remainder else None
    return private_key_kind(decode_base64(body))


def _find_non_pem_secrets(text: str, start: int, end: int) -> Iterator[Secret]:
    for match in _JWT.finditer(text, start, end):
        if is_signed_token(match[1], match[2]):
            yield Secret("signed_token", *match.span())
    for pattern, decode in ((_ANY_HEX, bytes.fromhex), (_BASE64, decode_base64)):
        for match in pattern.finditer(text, start, end):
            if kind := _decoded_kind(decode(match[0])):
                yield Secret(kind, *match.span())


def _decoded_kind(data: bytes) -> str | None:
    """Return the kind of secret in the decoded bytes, if any.

    ASCII data is scanned recursively, e.g. for a base64-encoded key file. The recursion terminates
    because decoding always shrinks the input.
    """
    nested_secrets = _find_validated_secrets(data.decode()) if data.isascii() else ()
    return private_key_kind(data) or next(
        (secret.kind for secret in nested_secrets), None
    )
