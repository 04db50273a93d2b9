"""Secrets in texts: keywords first, expressions only near them, checksums last.

One automaton finds every keyword of every kind in a single pass.  Only where
it reports a hit is an anchored expression tried.  Tokens that carry a
checksum are reported only when it fits, which leaves look-alikes alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.spans import find_spans

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
KINDS = ["assign", "access", "hex", "checked"]
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_RUN = 16
MASK = "[SECRET]"


def checksum(body: str) -> str:
    """The six characters that end a checked token: its CRC-32 in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out.rjust(6, "0")


def make_scanner() -> Callable[[str], list[tuple[int, int, str, bool]]]:
    """A function from a text to its secrets ``(start, end, kind, base)``, by start, then kind."""
    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    hex_digits = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

    def scan(text: str) -> list[tuple[int, int, str, bool]]:
        # One byte per code point, so that offsets in bytes are offsets in text.
        narrow = text.encode("latin-1", "replace")
        found, ends = [], dict.fromkeys(KEYWORDS, 0)
        for last, (kind, length) in automaton.iter(narrow.lower().decode("latin-1")):
            start = last - length + 1
            if start < ends[kind]:
                continue  # inside the match before it
            if kind == "assign" and (m := ASSIGN.match(text, start)):
                ends[kind] = m.end()
                if m.end(1) - m.start(1) >= 12:
                    found.append((start, m.end(), kind, True))
            elif kind == "access" and (m := ACCESS.match(text, start)):
                ends[kind] = m.end()
                if m.end() - start >= 18:
                    found.append((start, m.end(), kind, True))
            elif kind == "checked" and (m := CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
                ends[kind] = m.end()
                found.append((start, m.end(), kind, False))
        runs = narrow.translate(hex_digits)
        start = runs.find(b"x" * HEX_RUN)
        while start >= 0:
            end = runs.find(b" ", start)
            end = len(runs) if end < 0 else end
            found.append((start, end, "hex", True))
            start = runs.find(b"x" * HEX_RUN, end)
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))

    return scan


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``spans`` of all secrets in each whole text.

    Null and empty texts have none.  Equal rows each give their own row, and
    other columns of ``docs`` are not read."""
    return find_spans(docs, key, text, make_scanner)


def mask_text(text: str | None, spans: list[tuple]) -> str | None:
    """``text`` with every span replaced by a mask; overlapping spans share one."""
    out, done = [], 0
    for start, end, *_ in spans:
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]]) if spans else text


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; other columns and null texts stay as they are."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = make_scanner()
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array([t if t is None else mask_text(t, scan(t)) for t in texts], pa.string())

    masked = F.arrow_udf(run, "string")
    return docs.withColumn(text, masked(F.col(text)))
