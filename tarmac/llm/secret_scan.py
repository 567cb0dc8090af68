"""Secrets in texts: credentials by their form, keys and tokens by their structure.

Three patterns report what looks like a credential where it stands: an
assignment to a telling name, a cloud access key id, a long run of hex digits.

Anything else must prove what it is.  Candidates are runs of base64 or hex
digits and dotted triples; they are decoded, and reported only if the bytes parse:

* ``key``: a private key.  Either DER, where the outer sequence ends with a run of
  the candidate, every nested length adds up, and the fields are those of a
  PKCS#1, PKCS#8 or SEC 1 key; or an OpenSSH key with its length-prefixed fields.
  Its lines may be indented, quoted, or joined by written-out line breaks, as in JSON.
* ``signed``: a signed token whose header and payload are JSON objects and whose
  header names an algorithm.

Texts are scanned whole.  A NULL text is an empty one and holds nothing.
Places are counted in code points, the end exclusive.
"""

from __future__ import annotations

import base64
import bisect
import itertools
import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tarmac.llm.texts import read_text_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "key", "signed")

#: What may stand between the lines of a key: blanks, quote and comment marks, line breaks written as \\n, and
#: the operator that joins strings.
BREAK = re.compile(r"""(?:[\s"'>|*#,;]|\\+[nrt]?|(?<![A-Za-z0-9+/])(?:\+|//)(?=\s))++""")
#: Where a key in base64 can start: M and a letter up to P open a DER sequence, the other letters an OpenSSH key.
KEY_START = re.compile(r"(?:M(?=[A-P])|b(?=3BlbnNzaC1rZXktdjEA))(?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}+")
KEY_LINES = re.compile(rf"{KEY_START.pattern}(?:{BREAK.pattern}[A-Za-z0-9+/]++)*+")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")

INTEGER, BIT_STRING, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the values that fill ``data`` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            size = length & 0x7F
            length = int.from_bytes(data[at:at + size], "big")
            at += size
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def openssh_size(read: Callable[[int, int], bytes]) -> int | None:
    """How many bytes an OpenSSH key has, by its length fields; None if it is no such key.

    ``read`` gives the bytes between two places, so that only the fields are decoded.
    """
    def behind(at: int, n: int) -> int:
        for _ in range(n):
            at += 4 + int.from_bytes(read(at, at + 4), "big")
        return at

    if read(0, 15) != b"openssh-key-v1\0":
        return None
    at = behind(15, 3)  # cipher, key derivation and its options
    count = read(at, at + 4)
    keys = int.from_bytes(count, "big")
    if len(count) < 4 or not 0 < keys < 256:
        return None
    cipher_end = behind(15, 1)
    sealed = re.search(rb"(?:gcm|poly1305)@openssh\.com$", read(max(19, cipher_end - 24), cipher_end))
    return behind(at + 4, keys + 1) + (16 if sealed else 0)  # public keys, the private part, and its seal


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in one of the usual encodings."""
    if openssh_size(lambda a, b: data[a:b]):
        return True
    outer = der_fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    fields = der_fields(outer[0][1])
    if not fields or fields[0][0] != INTEGER:
        return False
    tags = [tag for tag, _ in fields]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # PKCS#8: version, algorithm, key
        algorithm = der_fields(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    if tags[:2] == [INTEGER, OCTETS]:  # SEC 1: version 1, key
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {INTEGER}  # PKCS#1: version, modulus, exponents, primes


def decoded(letters: str) -> bytes:
    """The bytes of unpadded base64; a single letter left over is ignored."""
    letters = letters[:len(letters) - (len(letters) % 4 == 1)]
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def decoded_parts(letters: str, start: int) -> Callable[[int, int], bytes]:
    """Reads bytes between two places of what the letters from ``start`` on encode."""
    def read(a: int, b: int) -> bytes:
        skipped = a // 3
        return decoded(letters[start + 4 * skipped:start + 4 * -(-b // 3)])[a - 3 * skipped:b - 3 * skipped]
    return read


def der_size(data: bytes) -> int:
    """How many bytes the value has that ``data`` starts with."""
    more = data[1] & 0x7F if data[1] > 0x80 else 0
    return 2 + more + (int.from_bytes(data[2:2 + more], "big") if more else data[1])


def base64_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys written in base64.

    A key says how long it is, so it is found whatever lines stand before and
    behind it.  Every line is tried as a key's first.
    """
    found = []
    for m in KEY_LINES.finditer(text):
        gaps = [(m.start(), m.start()), *(g.span() for g in BREAK.finditer(text, *m.span())), (m.end(), m.end())]
        lines = [(a, b) for (_, a), (b, _) in itertools.pairwise(gaps)]
        letters = "".join(text[a:b] for a, b in lines)
        ends = list(itertools.accumulate(b - a for a, b in lines))
        at = 0
        while at < len(lines):
            start, last = ends[at] - (lines[at][1] - lines[at][0]), None
            if KEY_START.match(text, lines[at][0]):
                if letters[start] == "M":
                    end = start - (-4 * der_size(decoded(letters[start:start + 12])) // 3)
                    line = bisect.bisect_left(ends, end)
                    if line < len(ends) and ends[line] == end and is_private_key(decoded(letters[start:end])):
                        last = line
                elif size := openssh_size(decoded_parts(letters, start)):
                    last = bisect.bisect_left(ends, start - (-4 * size // 3))
                    if last == len(ends):  # cut off: it goes on as long as its lines are full
                        full = lines[at][1] - lines[at][0]
                        last = next((i for i in range(at, len(lines)) if lines[i][1] - lines[i][0] != full), len(lines) - 1)
            if last is not None:
                end = lines[last][1]
                found.append((lines[at][0], end + len(re.match("={0,2}", text[end:end + 2])[0])))
                at = last
            at += 1
    return found


def is_signed_token(candidate: str) -> bool:
    """Whether header and payload decode to JSON objects and the header names an algorithm."""
    try:
        header, payload = (json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
                           for part in candidate.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(payload, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then by kind as listed in ``KINDS``."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("key", *span) for span in base64_keys(text)]
    found += [("key", *m.span()) for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    found += [("signed", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """The text with every stretch covered by spans replaced by one ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(SPANS)
def secrets(texts: pa.Array) -> pa.Array:
    """The spans found in a text column."""
    return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "")]
                     for t in texts], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; NULL stays NULL."""
    @F.arrow_udf(StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t and without(t, find_secrets(t), mark) for t in texts.to_pylist()], pa.string())
    return clean(text)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: how many of each form, and all spans as ``kind:start:end``."""
    docs = read_text_table(spark, tables_dir).select("doc_id", secrets("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_form = F.filter("found", lambda s: s.kind.isin(*KINDS[:3]))
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"), F.sha2(listed(by_form), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"), count("key").alias("n_key"), count("signed").alias("n_signed"))
