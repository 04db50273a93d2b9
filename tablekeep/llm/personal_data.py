"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find whole email and network addresses, card and phone numbers.  The
field then looks at every other token with a digit or an at sign.  A token is
tied to its neighbour and, over any distance, to the next token with the same
characters; messages passed along these ties until they settle make a repeated
or cut-off mention take the label of the full one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.sampling import bounded_sample
from tablekeep.llm.spans import find_spans

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["other", *KINDS]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: No address starts within a number; saying so keeps long numbers from being read again and again.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Bytes of a narrowed text: white space, digits and at signs, all else.
CLASSES = bytes(32 if c == 32 or 9 <= c <= 13 else 120 if 48 <= c <= 57 or c == 64 else 111 for c in range(256))
EDGE = ".,;:!?()[]{}<>\"'*#$%&|"
TRAINING_ROWS = 4000
SURE = 0.95
ROUNDS = 20


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_patterns(text: str) -> list[tuple[int, int, str]]:
    """The base spans ``(start, end, kind)``, by kind, then start."""
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last, "email"))
        at = text.find("@", max(at + 1, last))
    narrow = text.encode("latin-1", "replace")
    first = narrow.translate(CLASSES).find(b"x")
    if first < 0:
        return found
    # Nothing but a plus sign can come before the first digit of a match.
    first = max(0, first - 1)
    if text.count(".", first) >= 3:
        for m in IP.finditer(text, first):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text, first):
        digits = _digits(m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text, first):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return found


def tokens(text: str) -> list[tuple[int, int]]:
    """Ranges of the words with a digit or an at sign, without punctuation at their edges."""
    kinds, found = text.encode("latin-1", "replace").translate(CLASSES), []
    at = kinds.find(b"x")
    while at >= 0:
        start, end = kinds.rfind(b" ", 0, at) + 1, kinds.find(b" ", at)
        end = len(kinds) if end < 0 else end
        word = text[start:end]
        left = start + len(word) - len(word.lstrip(EDGE))
        found.append((left, max(left, start + len(word.rstrip(EDGE)))))
        at = kinds.find(b"x", end)
    return found


def shape(word: str) -> str:
    """What the field sees of a token by itself."""
    if "@" in word:
        return "at"
    digits = _digits(word)
    if any(c.isalpha() for c in word):
        return "letters"
    check = luhn(digits) if len(digits) >= 16 else ""
    return f"{min(len(digits), 20)} {min(word.count('.'), 4)} {min(word.count('-'), 4)} {word[:1] == '+'} {check}"


def ties(text: str, found: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of token numbers, and whether each pair is a repeat (1) or next to each other (0)."""
    pairs, kinds, seen = [], [], {}
    for i, (start, end) in enumerate(found):
        if i and start - found[i - 1][1] <= 4:
            pairs.append((i - 1, i))
            kinds.append(0)
        word = text[start:end].lower()
        own = word if "@" in word else _digits(word)
        if len(own) >= 5:
            if own in seen:
                pairs.append((seen[own], i))
                kinds.append(1)
            seen[own] = i
    return np.array(pairs, np.int64).reshape(-1, 2), np.array(kinds, np.int64)


@dataclass
class Field:
    """Log potentials: of a token's shape, and of the two labels of a tie."""

    shapes: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, len(LABELS), len(LABELS))))

    def marginals(self, words: list[str], known: np.ndarray, pairs: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Label probabilities per token by loopy message passing; ``known`` labels (else -1) are fixed."""
        unseen = np.array([0.0, *[-5.0] * len(KINDS)])
        own = np.stack([self.shapes.get(shape(w), unseen) for w in words])
        fixed = known >= 0
        own[fixed] = -50.0
        own[fixed, known[fixed]] = 0.0
        if len(pairs):
            source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
            weights = np.exp(np.concatenate([self.pairs[kinds], self.pairs[kinds].transpose(0, 2, 1)]))
            back = np.roll(np.arange(len(source)), len(pairs))
            sent = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, sent)
                free = belief[source] - sent[back]
                free = np.exp(free - free.max(axis=1, keepdims=True))
                new = np.log(np.einsum("ei,eij->ej", free, weights))
                new -= new.max(axis=1, keepdims=True)
                settled = np.abs(new - sent).max() < 1e-4
                sent = (new + sent) / 2
                if settled:
                    break
            np.add.at(own, target, sent)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def _known(found: list[tuple[int, int]], spans: list[tuple[int, int, str]]) -> np.ndarray:
    """The label of each token that a span covers in part, else -1."""
    labels = np.full(len(found), -1)
    starts = np.array([a for a, _ in found])
    ends = np.array([b for _, b in found])
    for start, end, kind in spans:
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = LABELS.index(kind)
    return labels


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> Field:
    """Fit the field piece by piece on at most ``rows`` texts, drawn from all.

    The patterns label the tokens.  Each potential is the log ratio of how often
    it was seen with its labels to what chance would give."""
    shapes: dict[str, np.ndarray] = {}
    pairs = np.zeros((2, len(LABELS), len(LABELS)))
    for row in bounded_sample(docs.select(F.col(text).alias("text")).dropna(), rows):
        found = tokens(row["text"])
        if not found:
            continue
        labels = np.maximum(_known(found, find_patterns(row["text"])), 0)
        for (start, end), label in zip(found, labels, strict=True):
            shapes.setdefault(shape(row["text"][start:end]), np.zeros(len(LABELS)))[label] += 1
        tied, kinds = ties(row["text"], found)
        np.add.at(pairs, (kinds, labels[tied[:, 0]], labels[tied[:, 1]]), 1)
    prior = np.array([2.0, *[0.02] * len(KINDS)])
    pairs = (pairs + pairs.transpose(0, 2, 1)) / 2 + 0.1 + np.eye(len(LABELS))
    totals = pairs.sum(axis=(1, 2), keepdims=True)
    chance = pairs.sum(axis=2, keepdims=True) * pairs.sum(axis=1, keepdims=True) / totals
    return Field({k: np.log((v + prior) / (v + prior).sum()) for k, v in shapes.items()}, np.log(pairs / chance))


def make_scanner(model: Field) -> Callable[[str], list[tuple[int, int, str, bool]]]:
    """A function from a text to its personal data ``(start, end, kind, base)``, by kind, then start."""

    def scan(text: str) -> list[tuple[int, int, str, bool]]:
        spans = find_patterns(text)
        found = tokens(text)
        known = _known(found, spans) if found else np.empty(0)
        out = [(a, b, kind, True) for a, b, kind in spans]
        if (known < 0).any():
            chances = model.marginals([text[a:b] for a, b in found], known, *ties(text, found))
            best, last = chances.argmax(axis=1), -2
            for i in np.flatnonzero((known < 0) & (best > 0) & (chances.max(axis=1) >= SURE)).tolist():
                (start, end), kind = found[i], LABELS[best[i]]
                if start == end:
                    continue
                if last == i - 1 and out[-1][2] == kind and not out[-1][3] and start - out[-1][1] <= 4:
                    start = out.pop()[0]  # a number written in several groups
                out.append((start, end, kind, False))
                last = i
        return sorted(out, key=lambda s: (KINDS.index(s[2]), s[0], s[1]))

    return scan


def find_personal_data(docs: DataFrame, model: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``spans`` of all personal data in each whole text.

    ``model`` comes from ``train``.  Null and empty texts have none.  Equal rows
    each give their own row, and other columns of ``docs`` are not read."""
    return find_spans(docs, key, text, lambda: make_scanner(model))
