r"""Secret scan: credentials by pattern, and encoded keys confirmed by their structure.

Three patterns report by form alone: assignments to names such as
``password`` or ``api_key``, access key ids, and long runs of hex digits.
Further candidates are decoded first and reported only if the bytes parse:

* ``signed_token``: three base64url parts joined by dots, of which the first
  is a JSON object that names a signature algorithm and the second a JSON object;
* ``private_key``: base64 text, wrapped over lines (also with line ends written as
  ``\n``, as in JSON and settings files) or not, or hex digits that
  decode to a nested tag-length-value encoding whose lengths fit exactly and
  whose integers are those of a private key, or to a key file whose length-prefixed
  fields fit.

Spans are in code points, the end is exclusive. Null and empty texts have no
spans. Rows are kept as they come, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read

#: In the order in which spans that start at one place are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
PATTERN_KINDS = KINDS[:3]

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A JSON object starts with ey in base64, or with ew if a line end or tab follows its brace.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.(e[wy][A-Za-z0-9_-]*)\.([A-Za-z0-9_-]*)")
#: A line end within a key, as it is or escaped.
_WRAP = r"(?:\s{1,2}|(?:\\{1,2}[nr]){1,2})"
_START = r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))"
#: Key encodings start with a sequence tag (base64 M, hex 30) or with the name of the key file format.
_SEQUENCE_HEAD = re.compile(rf"{_START}M[A-P][A-Za-z0-9+/]{{14}}")
_LINE = re.compile(rf"([A-Za-z0-9+/]+){_WRAP}?")
_KEY_FILE_TEXT = re.compile(rf"{_START}b3BlbnNza[A-Za-z0-9+/]{{14,}}"
                     rf"(?:{_WRAP}[A-Za-z0-9+/]{{16,}})*(?:{_WRAP}[A-Za-z0-9+/]{{1,15}}(?==|{_WRAP}-----END))?={{0,2}}")
_BLANKS = re.compile(r"\s+|\\+[nr]")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9a-f]{46,}|[0-9A-F]{46,})")
_KEY_FILE = b"openssh-key-v1\0"
_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tags and contents of elements that fill the bytes exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        out.append((tag, data[at:at + length]))
        at += length
    return out


def _is_private_key(data: bytes) -> bool:
    """A key file, or a sequence that starts with a small version number and
    goes on as an RSA, DSA, elliptic curve or wrapped private key does."""
    if data.startswith(_KEY_FILE):
        at, fields = len(_KEY_FILE), 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation, its options
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    if not inner or len(inner) < 2 or inner[0][0] != _INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == _INTEGER:  # RSA has nine integers, DSA six
        return len(inner) >= 6 and all(t == _INTEGER for t in tags[:6])
    if tags[1] == _OCTETS:  # elliptic curve: the secret number itself
        return len(inner[1][1]) >= 16
    return tags[1] == _SEQUENCE and len(inner) >= 3 and tags[2] == _OCTETS and _elements(inner[1][1]) is not None


def _decoded(text: str, url: bool = False) -> bytes | None:
    text = _BLANKS.sub("", text).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if url else None, validate=True)
    except (binascii.Error, ValueError):
        return None


def _sequence_at(text: str, start: int) -> tuple[bytes, int] | None:
    """The sequence whose base64 text starts there, and where that text ends. Its own length
    says how many characters belong to it, so whatever follows is left alone. No key needs
    a length of more than two bytes."""
    head = base64.b64decode(text[start:start + 8])
    size = head[1] & 0x7F if head[1] >= 0x80 else 0
    if size > 2 or head[1] == 0x80:
        return None
    n_bytes = 2 + size + (int.from_bytes(head[2:2 + size], "big") if size else head[1])
    missing = -(-n_bytes * 4 // 3)
    lines, at, end = [], start, start
    while missing and (line := _LINE.match(text, at)):
        lines.append(line[1][:missing])
        missing -= len(lines[-1])
        end, at = at + len(lines[-1]), line.end()
    if missing:
        return None
    padding = -n_bytes % 3
    return _decoded("".join(lines)), end + padding * (text[end:end + padding] == "=" * padding)


def _json_object(text: str) -> dict:
    try:
        found = json.loads(_decoded(text, url=True) or b"")
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def pattern_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Leftmost non-overlapping matches of each pattern that are long enough."""
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        yield from ((m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from ((m.start(), m.end(), "access") for m in _ACCESS.finditer(text))
    yield from ((m.start(), m.end(), "hex") for m in _HEX.finditer(text))


def confirmed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Candidates whose decoded bytes have the structure of a signed token or a private key."""
    if ".ey" in text or ".ew" in text:
        for m in _TOKEN.finditer(text):
            if isinstance(_json_object(m[1]).get("alg"), str) and _json_object(m[2]):
                yield m.start(), m.end(), "signed_token"
    at = 0
    while m := _SEQUENCE_HEAD.search(text, at):
        found = _sequence_at(text, m.start())
        if found and _is_private_key(found[0]):
            at = found[1]
            yield m.start(), at, "private_key"
        else:
            at = m.end()
    for m in _KEY_FILE_TEXT.finditer(text):
        if (data := _decoded(m[0])) and _is_private_key(data):
            yield m.start(), m.end(), "private_key"
    for m in _LONG_HEX.finditer(text):
        if len(m[0]) % 2 == 0 and _is_private_key(bytes.fromhex(m[0])):
            yield m.start(), m.end(), "private_key"


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of KINDS."""
    if not text:
        return []
    return sorted([*pattern_spans(text), *confirmed_spans(text)], key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column | str) -> Column:
    """The secrets of each text, as an array of start, end and kind."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t.as_py())] for t in texts], kind)

    return spans(text)


def redacted(text: str | None, mark: str) -> str | None:
    """The text with each run of overlapping secrets replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact(text: Column | str, mark: str = "[SECRET]") -> Column:
    """Each text with its secrets replaced by ``mark``; null stays null."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t.as_py(), mark) for t in texts], pa.string())

    return clean(text)


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document, how many secrets each pattern finds, a digest of
    those spans, and all spans as ``kind:start:end`` joined by commas."""
    schema = (f"{id_column} {docs.schema[id_column].dataType.simpleString()}, n_assign bigint, n_access bigint, "
              "n_hex bigint, base_sha256 string, spans string")

    def scanned(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = find_secrets(text.as_py())
                base = [s for s in found if s[2] in PATTERN_KINDS]
                rows.append((*(sum(s[2] == k for s in base) for k in PATTERN_KINDS),
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(found)))
            columns = [*zip(*rows)] or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(id_column, text_column).mapInArrow(scanned, schema)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every whole document."""
    return scan(read(spark, folder, "documents"))
