"""Find secrets in texts, and confirm encoded keys by decoding and parsing them.

Three plain patterns report assignments of passwords and tokens, cloud access
key ids and long hex strings. Longer base64 and hex runs and dotted tokens are
candidates only: they are decoded, and reported when their structure proves
them. A private key must be a DER sequence whose nested lengths add up, or an
OpenSSH key file, and may begin anywhere in its run and go on over line breaks,
also escaped or indented ones; a signed token must have a JSON header that names its
algorithm and a JSON body.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "signed")
PLAIN = KINDS[:3]
LEAST_ASSIGNED = 12

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
# A longest run under the least length can't hold a run that reaches it.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BREAK = re.compile(r"(?:\\+[rn]|[\r\n])(?:\\+[rnt]|[\x20\t\r\n])*")
ENCODED = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:{BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
HEX_DATA = re.compile(rf"[0-9A-Fa-f]{{48,}}(?:{BREAK.pattern}[0-9A-Fa-f]+)*")
# How a DER sequence with a length of at most four bytes begins, and the OpenSSH mark.
ENCODED_START = re.compile(r"M[A-I]|b3BlbnNzaC1rZXktdjEA")
HEX_START = re.compile(r"30[0-8]|6f70656e7373682d6b65792d763100", re.IGNORECASE)
# Looked for only in runs that are followed by two dots, so that a long run is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.[A-Za-z0-9_-]{2,}\.)[A-Za-z0-9_-]*?"
                    r"(ey[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*)")

OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the DER element at ``at``; None if its length can't be read."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        start += size & 0x7F
        if not 1 <= size & 0x7F <= 4 or start > len(data):
            return None
        size = int.from_bytes(data[at + 2:start], "big")
    return data[at], start, start + size


def _der_key_length(data: bytes) -> int | None:
    """Bytes of the private key that ``data`` begins with, if its nested lengths fit."""
    whole = _element(data, 0)
    if not whole or whole[0] != SEQUENCE or whole[2] > len(data):
        return None
    tags, at = [], whole[1]
    while at < whole[2]:
        part = _element(data, at)
        if not part or part[2] > whole[2]:
            return None
        tags.append(part[0])
        at = part[2]
    pkcs8 = tags[:3] == [INTEGER, SEQUENCE, OCTETS]
    elliptic = tags[:2] == [INTEGER, OCTETS]
    rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
    return whole[2] if pkcs8 or elliptic or rsa else None


def _openssh_key_length(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key that ``data`` begins with."""
    if not data.startswith(OPENSSH):
        return None
    at = len(OPENSSH)
    for field in range(6):  # cipher, key derivation, its options, count, public and private part
        if at + 4 > len(data):
            return None
        at += 4 + (0 if field == 3 else int.from_bytes(data[at:at + 4], "big"))
    return at if at <= len(data) else None


def _from_base64(letters: str) -> bytes:
    if len(letters) % 4 == 1:
        letters = letters[:-1]
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def _from_hex(letters: str) -> bytes:
    return bytes.fromhex(letters[:len(letters) // 2 * 2])


def _key_letters(letters: str, at: int, bits: int, decode: Callable[[str], bytes]) -> int | None:
    """How many letters of ``bits`` bits the private key at ``at`` takes; None if there is none."""
    head = decode(letters[at:at + 96 // bits])
    if head[:1] == bytes([SEQUENCE]):
        # All keys begin with a number, so most other places need no more than their head.
        whole = _element(head, 0)
        if not whole or head[whole[1]:whole[1] + 1] != bytes([INTEGER]):
            return None
        size = _der_key_length(decode(letters[at:at - (-whole[2] * 8 // bits)]))
    else:
        size = _openssh_key_length(decode(letters[at:]))
    return size and -(-size * 8 // bits)


def _encoded_keys(text: str, start: int, end: int, opening: re.Pattern, bits: int,
                  decode: Callable[[str], bytes]) -> Iterator[tuple[int, int]]:
    """(start, end) of all private keys in a run of encoded data, wherever they begin in it."""
    letters = BREAK.sub("", text[start:end]).rstrip("=")

    def place(index: int) -> int:
        at = start
        for gap in BREAK.finditer(text, start, end):
            if index < gap.start() - at:
                break
            index -= gap.start() - at
            at = gap.end()
        return at + index

    at = 0
    while found := opening.search(letters, at):
        at = found.start()
        if size := _key_letters(letters, at, bits, decode):
            last = place(at + size - 1) + 1
            while last < end and text[last] == "=":
                last += 1
            yield place(at), last
        at += size or 1


def _part(text: str) -> object:
    try:
        return json.loads(base64.urlsafe_b64decode(text + "=" * (-len(text) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return None


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of KINDS."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        found += [("key", *span) for span in _encoded_keys(text, *m.span(), ENCODED_START, 6, _from_base64)]
    for m in HEX_DATA.finditer(text):
        found += [("key", *span) for span in _encoded_keys(text, *m.span(), HEX_START, 4, _from_hex)]
    for m in SIGNED.finditer(text):
        header, body, _ = m[1].split(".")
        if isinstance(names := _part(header), dict) and "alg" in names and isinstance(_part(body), dict):
            found.append(("signed", *m.span(1)))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(text: Column | str) -> Column:
    """Array of (kind, start, end) for a text column; empty for null and for clean texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scanned(texts: pa.Array) -> pa.Array:
        spans = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(x.as_py())]
                         for x in texts], pa.list_(spans))

    return scanned(text)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every stretch that secrets cover replaced by one ``mark``."""
    if not text or not (spans := find_secrets(text)):
        return text
    out, done, last = [], 0, -1
    for _, start, end in spans:
        if start > last:
            out += [text[done:start], mark]
        done = last = max(done, end)
    return "".join(out) + text[done:]


def redacted(text: Column | str) -> Column:
    """A text column without its secrets; null stays null."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([redact(x.as_py()) for x in texts], pa.string())

    return cleaned(text)
