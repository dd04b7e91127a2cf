"""Secrets in texts, also where they hide under layers of encoding.

A worklist starts with the text itself. Each layer on it is scanned for secrets and for encoded parts: URL
escapes, Unicode escapes, base64, and compressed data within base64. What decodes to text is a new layer, scanned
and decoded in turn until nothing is left to unwrap. A layer that repeats one around it is not unwrapped
again. Every character of a layer knows which characters of the document it came from, so spans
always refer to the document.

Base64 may follow or precede other letters and signs of its alphabet, as in a path. A run that is no text as a whole is
therefore decoded from each of its first four characters on, which covers every possible start, and each longer part that
is text becomes a layer. Lines of base64 are read one by one, and also joined, as base64 is often wrapped.

Three kinds of secrets are told apart: values assigned to a name such as ``password`` or ``api_key``
(``assign``), access key ids (``access``) and long hexadecimal numbers (``hex``). A null text counts as empty.
Compressed data may have several members and any length: it is unpacked and scanned in pieces of about ``PIECE`` characters,
each of which begins with the last ``OVERLAP`` ones of the piece before.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.tables import per_text
from mezze.sources.tables import table_path

KINDS = ("assign", "access", "hex")
PIECE = 1 << 22
OVERLAP = 1 << 16
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Only from the start of a run, and without going back in it: long runs have no line end.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")
_DIGIT = re.compile(r"[A-Za-z0-9+/_-]")
#: How gzip and zlib data begin in base64.
_PACKED = re.compile(r"H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
#: UTF-8 without control characters, as long as the shortest secret at least.
_TEXT = re.compile(
    rb"(?:[\x09-\x0d\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){16,}"
)
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")


class Places(NamedTuple):
    """Where in the document each character of a layer came from, in 16 bytes a character."""

    starts: array
    ends: array

    def add(self, span: tuple[int, int], times: int = 1) -> None:
        self.starts.extend(array("q", span[:1]) * times)
        self.ends.extend(array("q", span[1:]) * times)


#: None for the document itself.
Origin = Places | None


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each secret written plainly in ``text``."""
    if "=" in text or ":" in text:
        # A match whose value is too short still uses up its characters.
        yield from (("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    yield from (("access", m.start(), m.end()) for m in _ACCESS.finditer(text))
    yield from (("hex", m.start(), m.end()) for m in _HEX.finditer(text))


def _place(origin: Origin, start: int, end: int) -> tuple[int, int]:
    return (start, end) if origin is None else (origin.starts[start], max(origin.ends[start:end]))


def _unescaped(text: str, origin: Origin, pattern: re.Pattern, step: int, decode) -> tuple[str, Origin] | None:
    """``text`` with all runs of escapes decoded; ``step`` characters make a byte or code unit."""
    parts, places, at = [], Places(array("q"), array("q")), 0

    def copy(start: int, end: int) -> None:
        places.starts.extend(array("q", range(start, end)) if origin is None else origin.starts[start:end])
        places.ends.extend(array("q", range(start + 1, end + 1)) if origin is None else origin.ends[start:end])

    for run in pattern.finditer(text):
        try:
            decoded, widths = decode(run[0])
        except ValueError:
            continue
        parts += [text[at : run.start()], decoded]
        copy(at, run.start())
        at = run.start()
        for width in widths:
            places.add(_place(origin, at, at + width * step))
            at += width * step
    if not parts:
        return None
    copy(at, len(text))
    return "".join([*parts, text[at:]]), places


def _from_url(run: str) -> tuple[str, list[int]]:
    decoded = bytes.fromhex(run.replace("%", "")).decode()
    return decoded, [len(c.encode()) for c in decoded]


def _from_unicode(run: str) -> tuple[str, list[int]]:
    decoded = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
    return decoded, [2 if c > "￿" else 1 for c in decoded]


def _as_text(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return None if not text or _CONTROL.search(text) else text


def _unpacks(data: bytes) -> bool:
    """Whether ``data`` can be the beginning of gzip or zlib data."""
    try:
        zlib.decompressobj(wbits=47).decompress(data, 1024)
    except zlib.error:
        return False
    return True


def _unpacked(data: bytes) -> Iterator[str]:
    """The text in gzip or zlib data, member after member. A long one comes in pieces that overlap."""
    decoder, text, whole = codecs.getincrementaldecoder("utf-8")(), "", 0
    while data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0):
        unpack = zlib.decompressobj(wbits=47)
        while not unpack.eof:
            try:
                part = decoder.decode(unpack.decompress(data, PIECE))
            except (zlib.error, UnicodeDecodeError):
                part = ""
            data = unpack.unconsumed_tail
            if _CONTROL.search(part) or not part and not unpack.eof:
                data = b""  # no text, or cut short: what came before it remains
                break
            text += part
            if len(text) > PIECE:
                yield text
                text, whole = text[-OVERLAP:], 0
        else:
            data, whole = unpack.unused_data, len(text)
    if whole:
        yield text[:whole]


def _bytes(digits: str) -> bytes:
    """Decode base64 of either alphabet; a last digit that makes no byte is left out."""
    digits = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(digits + "=" * (-len(digits) % 4), b"-_" if "-" in digits or "_" in digits else None)


def _from_base64(digits: str, at: Sequence[int], end: int, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """The texts within base64 ``digits``, which stand at the places ``at`` of a layer, up to its place ``end``."""

    def layer(inner: str, first: int, skipped: int) -> tuple[str, Origin]:
        # Byte k lies in the characters from 4k/3 on; a letter may have several bytes.
        places, k = Places(array("q"), array("q")), skipped
        for c in inner:
            n = len(c.encode())
            places.add(_place(origin, at[first + k * 4 // 3], at[first - (-(k + n) * 4 // 3) - 1] + 1))
            k += n
        return inner, places

    if len(digits) % 4 != 1 and (inner := _as_text(_bytes(digits))):
        yield layer(inner, 0, 0)
        return
    for first in range(4):
        yield from (layer(m[0].decode(), first, m.start()) for m in _TEXT.finditer(_bytes(digits[first:])))
    for start in _PACKED.finditer(digits):
        # The beginning tells nearly always that it is no compressed data.
        if _unpacks(_bytes(digits[start.start() : start.start() + 1024])):
            for inner in _unpacked(_bytes(digits[start.start() :])):
                places = Places(array("q"), array("q"))
                places.add(_place(origin, at[start.start()], end), len(inner))
                yield inner, places


def _layers(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """The layers directly below this one."""
    if "%" in text and (layer := _unescaped(text, origin, _URL, 3, _from_url)):
        yield layer
    if "\\u" in text and (layer := _unescaped(text, origin, _UNICODE, 6, _from_unicode)):
        yield layer
    for run in _BASE64.finditer(text):
        yield from _from_base64(run[0].rstrip("="), range(*run.span()), run.end(), origin)
    for run in _WRAPPED.finditer(text):
        places = array("q", (run.start() + m.start() for m in _DIGIT.finditer(run[0])))
        yield from _from_base64("".join(_DIGIT.findall(run[0])), places, run.end(), origin)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """All secrets of a text as (kind, start, end, layers around it), each span once with the fewest layers."""
    found: dict[tuple[str, int, int], int] = {}
    # Layers are unwrapped when their turn comes, so only those around the present one are held.
    work: list[tuple[Iterator[tuple[str, Origin]], tuple[str, ...]]] = [(iter([(text or "", None)]), ())]
    done: dict[tuple, int] = {}
    while work:
        layers, around = work[-1]
        if (unwrapped := next(layers, None)) is None:
            work.pop()
            continue
        layer, origin = unwrapped
        if origin is not None:
            seen = (hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest(), origin.starts[0], origin.ends[0], origin.starts[-1], origin.ends[-1])
            if layer in around or done.get(seen, len(around) + 1) <= len(around):
                continue
            done[seen] = len(around)
        for kind, start, end in scan(layer):
            span = (kind, *_place(origin, start, end))
            found[span] = min(len(around), found.get(span, len(around)))
        work.append((_layers(layer, origin), (*around, layer)))
    return sorted(((k, a, b, n) for (k, a, b), n in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of kind, start, end (code points, end exclusive)
    and depth (0: written plainly), in the order of start and kind."""

    def make():
        return lambda texts: {"secrets": [[dict(zip(("kind", "start", "end", "depth"), s)) for s in find_secrets(t)] for t in texts]}

    return per_text(docs.select("doc_id", "text"), "doc_id long, secrets array<struct<kind:string,start:int,end:int,depth:int>>", make)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the plainly written ones by kind, their digest, and all spans."""
    found = secret_spans(spark.read.parquet(table_path(tables_dir, "documents")))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    counts = [F.size(_of_kind(plain, k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
