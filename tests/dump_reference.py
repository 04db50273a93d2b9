"""A sequential, pure-Python reading of dump lines, used to check the Spark jobs.

It walks each file's lines in order with a plain state machine, which is the
most direct statement of the format; the Spark jobs instead route lines with
markers and range joins.
"""

from __future__ import annotations

import math
import re
import struct
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

HEADER = re.compile(rb"COPY ([\x21-\x7e]+?) \(([\x21-\x7e]+(?:, [\x21-\x7e]+)*)\) FROM stdin;")
NAME = re.compile(rb"[\x21-\x7e]+")
ENCODING = re.compile(rb"SET client_encoding = '([^']*)';")


def _header(line: bytes):
    m = HEADER.fullmatch(line)
    if not m:
        return None
    table, cols = m.group(1), m.group(2).split(b", ")
    for name in [table, *cols]:
        if not NAME.fullmatch(name) or any(c in name for c in b",()"):
            return None
    return table.decode(), [c.decode() for c in cols]


def by_file(rows):
    files = defaultdict(list)
    for fn, ln, line in rows:
        files[fn].append((ln, bytes(line)))
    for fn in files:
        files[fn].sort()
    return files


def encodings(files):
    out = {}
    for fn, lines in files.items():
        enc = "UTF8"
        for _, line in lines:
            m = ENCODING.fullmatch(line)
            if m:
                enc = m.group(1).decode("latin-1").upper()
                break
        out[fn] = enc
    return out


def decode(line: bytes, enc: str) -> str:
    return line.decode("latin-1") if enc == "LATIN1" else line.decode("utf-8", "replace")


def split(rows):
    """dump_split rows: (file_name, line_no, table_name, columns, line, terminated)."""
    out, sections = [], []
    for fn, lines in by_file(rows).items():
        current, members = None, []
        for ln, line in lines:
            if current is None:
                h = _header(line)
                if h:
                    current, members = (ln, *h), []
                continue
            if line == b"\\.":
                sections.append((fn, current, members, True))
                current = None
                continue
            members.append((ln, line))
        if current is not None:
            sections.append((fn, current, members, False))
    for fn, (hl, table, cols), members, term in sections:
        for ln, line in members:
            out.append((fn, ln, table, tuple(cols), line, term))
    return out, sections


def section_counts(rows):
    _, sections = split(rows)
    return [(fn, hl, t, tuple(c), len(m), term) for fn, (hl, t, c), m, term in sections]


def unescape(field: str):
    """(value, ok) for one COPY text field."""
    if field == "\\N":
        return None, True
    out, i = [], 0
    while i < len(field):
        ch = field[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        if i + 1 >= len(field):
            return None, False
        nxt = field[i + 1]
        mapped = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}.get(nxt)
        if mapped is None:
            return None, False
        out.append(mapped)
        i += 2
    return "".join(out), True


def copy_load(rows):
    """copy_load rows: (file_name, line_no, table_name, columns, fields, error)."""
    split_rows, _ = split(rows)
    enc = encodings(by_file(rows))
    out = []
    for fn, ln, table, cols, line, _ in split_rows:
        raw = decode(line, enc[fn]).split("\t")
        fields, bad = [], False
        for f in raw:
            v, ok = unescape(f)
            bad = bad or not ok
            fields.append(v)
        error = "field_count" if len(raw) != len(cols) else ("escape" if bad else None)
        out.append((fn, ln, table, cols, tuple(fields), error))
    return out


INT_RANGE = {"smallint": 16, "integer": 32, "bigint": 64}
INT_TEXT = re.compile(r" *[+-]?[0-9]+ *")
NUM_TEXT = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")
TRUE = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}


def parse(text: str, kind: str, width=None, scale=2, precision=10):
    """(value, ok) for text declared as ``kind``."""
    if kind == "text":
        return text, True
    if kind == "char":
        if len(text) <= width:
            return text.ljust(width), True
        t = text.rstrip(" ")
        return (t.ljust(width), True) if len(t) <= width else (None, False)
    if kind in INT_RANGE:
        if not INT_TEXT.fullmatch(text):
            return None, False
        v = int(text.strip(" "))
        bits = INT_RANGE[kind]
        return (v, True) if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else (None, False)
    if kind == "real":
        s = text.strip(" ")
        low = s.lower()
        if low in ("nan", "+nan", "-nan"):
            return float("nan"), True
        if low in ("inf", "+inf", "infinity", "+infinity"):
            return float("inf"), True
        if low in ("-inf", "-infinity"):
            return float("-inf"), True
        if not NUM_TEXT.fullmatch(text):
            return None, False
        try:
            v = struct.unpack("f", struct.pack("f", float(s)))[0]
        except OverflowError:
            return None, False
        return (None, False) if math.isinf(v) else (v, True)
    if kind == "numeric":
        if not NUM_TEXT.fullmatch(text):
            return None, False
        try:
            d = Decimal(text.strip(" ")).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        return (d, True) if abs(d) < Decimal(10) ** (precision - scale) else (None, False)
    if kind == "boolean":
        w = text.strip(" \t\n\r\f\v").lower()
        if w in TRUE:
            return True, True
        if w in FALSE:
            return False, True
        return None, False
    raise ValueError(kind)


def conform(rows, spec):
    """conform_<table> rows: (file_name, line_no, *columns, errors)."""
    out = []
    for fn, ln, table, cols, fields, error in copy_load(rows):
        if table != spec.name or error is not None:
            continue
        values, errors = [], []
        for c in spec.columns:
            text = fields[cols.index(c.name)] if c.name in cols else None
            if text is None:
                values.append(None)
                continue
            v, ok = parse(text, c.kind, c.width, c.scale or 0, c.precision or 10)
            values.append(v if ok else None)
            if not ok:
                errors.append(c.name)
        out.append((fn, ln, *values, tuple(errors)))
    return out
