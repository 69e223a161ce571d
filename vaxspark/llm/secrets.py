"""Find credentials in texts.

Three patterns give the plain findings: values assigned to a name such as
``password``, cloud access key ids, and long hexadecimal runs.  Keys and
signed tokens carry no such name, and many harmless texts look like them, so
base64 and hexadecimal runs are decoded and reported only if their structure
is that of a secret: the nested lengths of a key's encoding add up to the last
byte, or a token's header names a signature that it has.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds of findings, in the order in which those with one start are listed:
#: those of the plain patterns, then those told by their structure.
PATTERNS = ("assign", "access", "hex")
KINDS = (*PATTERNS, "key", "token")

FOUND = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("structure", "string"))

_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LEAST_ASSIGNED = 12

# A run of base64, over several lines if the first is a long one; a run of
# hexadecimal pairs; three base64url parts, the first of which begins with {".
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
_HEX_PAIRS = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

_INTEGER, _BITS, _OCTETS, _OBJECT, _SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"

#: Bytes of a signature by the algorithm that a token's header names; None for any.
_SIGNATURES = {
    "HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": None,
    "RS256": None, "RS384": None, "RS512": None, "PS256": None, "PS384": None, "PS512": None,
}
_LEAST_SIGNATURE = 32


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the element at ``at`` (X.690,
    definite lengths); None if there is none."""
    if at + 2 > len(data):
        return None
    size, begin = data[at + 1], at + 2
    if size > 0x80:
        begin += size - 0x80
        if size > 0x84 or begin > len(data):
            return None
        size = int.from_bytes(data[at + 2 : begin])
    elif size == 0x80:
        return None
    return data[at], begin, begin + size


def _elements(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """All elements of a range; None unless they fill it to the last byte."""
    found = []
    while begin < end:
        element = _element(data, begin)
        if element is None or element[2] > end:
            return None
        found.append(element)
        begin = element[2]
    return found


def _key_in_der(data: bytes) -> tuple[str, int] | None:
    """The kind of private key that ``data`` begins with, and its size."""
    outer = _element(data, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] > len(data):
        return None
    parts = _elements(data, *outer[1:])
    if not parts:
        return None
    tags = [tag for tag, *_ in parts]
    version = int.from_bytes(data[parts[0][1] : parts[0][2]]) if tags[0] == _INTEGER else None

    def names_algorithm(part: tuple[int, int, int]) -> bool:
        inner = _elements(data, *part[1:]) if part[0] == _SEQUENCE else None
        return bool(inner) and inner[0][0] == _OBJECT

    kind = None
    if version in (0, 1) and tags[1:3] == [_SEQUENCE, _OCTETS] and names_algorithm(parts[1]):
        kind = "PKCS#8 private key"
    elif version in (0, 1) and len(tags) >= 9 and set(tags[:9]) == {_INTEGER}:
        kind = "RSA private key"
    elif version == 0 and tags == [_INTEGER] * 6:
        kind = "DSA private key"
    elif version == 1 and tags[1:2] == [_OCTETS] and all(tag in (0xA0, 0xA1) for tag in tags[2:]):
        kind = "EC private key"
    elif tags == [_SEQUENCE, _OCTETS] and names_algorithm(parts[0]):
        kind = "encrypted private key"
    return kind and (kind, outer[2])


def _key_in_openssh(data: bytes) -> tuple[str, int] | None:
    """As above, for the format of OpenSSH: three strings, a number of keys,
    that many public keys, and the private part, each after its length."""
    at, left = len(_OPENSSH), 3
    counted = False
    while left:
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data):
            return None
        at += 4 + size
        left -= 1
        if not left and not counted:
            keys = int.from_bytes(data[at : at + 4])
            if not 1 <= keys <= 16:
                return None
            at, left, counted = at + 4, keys + 1, True
    return "OpenSSH private key", at


def private_key(data: bytes) -> tuple[str, int] | None:
    """The kind and size of the private key that ``data`` begins with."""
    return _key_in_openssh(data) if data.startswith(_OPENSSH) else _key_in_der(data)


def _decoded(part: str) -> bytes:
    """Base64 of either alphabet; an incomplete last group is left out."""
    whole = part[: len(part) - (len(part) % 4 == 1)]
    return base64.b64decode(whole + "=" * (-len(whole) % 4), altchars=b"-_" if re.search("[-_]", whole) else None)


def _keys(text: str) -> Iterator[tuple[str, int, int, str]]:
    for match in _BASE64.finditer(text):
        if match[0][0] not in "Mb":  # what both encodings begin with
            continue
        places = [i for i, c in enumerate(match[0]) if c not in "\r\n="]
        found = private_key(_decoded("".join(match[0][i] for i in places)))
        if found:
            last = places[(found[1] * 4 + 2) // 3 - 1] + 1
            while last < len(match[0]) and match[0][last] == "=":
                last += 1
            yield "key", match.start(), match.start() + last, found[0]
    for match in _HEX_PAIRS.finditer(text):
        found = private_key(binascii.unhexlify(match[0]))
        if found:
            yield "key", match.start(), match.start() + 2 * found[1], found[0]


def _tokens(text: str) -> Iterator[tuple[str, int, int, str]]:
    for match in _TOKEN.finditer(text):
        try:
            header, claims = (json.loads(_decoded(match[i])) for i in (1, 2))
        except (ValueError, RecursionError):
            continue
        if not isinstance(header, dict) or not isinstance(claims, dict):
            continue
        algorithm, signature = header.get("alg"), _decoded(match[3])
        if not isinstance(algorithm, str) or algorithm not in _SIGNATURES:
            continue
        if len(signature) == _SIGNATURES[algorithm] or (_SIGNATURES[algorithm] is None and len(signature) > _LEAST_SIGNATURE):
            yield "token", *match.span(), f"{algorithm} signed token"


def secrets_of(text: str | None) -> list[tuple[str, int, int, str | None]]:
    """Kind, start, end and structure of each finding, by start and kind.
    Positions count characters, and the end is exclusive."""
    if not text:
        return []
    found: list[tuple[str, int, int, str | None]] = [
        ("assign", *m.span(), None) for m in _ASSIGNED.finditer(text) if len(m[1]) >= _LEAST_ASSIGNED
    ]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    found += _keys(text)
    found += _tokens(text)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


@F.pandas_udf(FOUND)
def _found(texts: pd.Series) -> pd.Series:
    names = FOUND.elementType.names
    return pd.Series([[dict(zip(names, f)) for f in secrets_of(text)] for text in texts], dtype=object)


def find_secrets(text: Column) -> Column:
    """All findings in a text: an array of ``(kind, start, end, structure)``.

    ``structure`` says what a decoded key or token is, and is null for the
    plain patterns; one secret can be found both ways.  Null and empty texts
    have none.  Bytes that aren't valid UTF-8 count as one replacement
    character each, as Spark replaces them.
    """
    return _found(F.make_valid_utf8(text))
