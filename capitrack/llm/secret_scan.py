"""Credentials left in texts.

One Aho-Corasick pass over the lowered text finds the words and prefixes that every credential of a
known form carries; only there is the form's regular expression tried, anchored at the hit.  Long
hexadecimal keys carry no such word and are found by their own expression.  Tokens that embed a
checksum are reported only if it holds, so look-alikes are left out.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from capitrack.llm.decontaminate import lowered

KINDS = ("assign", "access", "hex", "github", "npm")
SPANS = "array<struct<kind: string, start: long, end: long>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Lower-case keyword -> the form that begins with it.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
    "ghs_": "github", "ghr_": "github", "npm_": "npm",
}


def checksum(body: str) -> str:
    """The six base-62 digits of the body's CRC-32 that close GitHub and npm tokens."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, by start, then in the order of KINDS.

    Matches of one kind do not overlap: a match that is too short to count still uses up its text.
    """
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    hits = sorted((end - length + 1, kind) for end, (length, kind) in automaton.iter(lowered(text)))
    for start, kind in hits:
        if start < done[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED).match(text, start)
        if not match:
            continue
        done[kind] = match.end()
        if kind == "assign":
            good = len(match[2]) >= 6
        elif kind == "access":
            good = len(match[0]) >= 20
        else:
            good = checksum(match[1]) == match[2]
        if good:
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(text: Column) -> Column:
    """An array of (kind, start, end) per text, in code points with the end exclusive.

    Kinds: ``assign`` (a password, secret, token or API key given a value), ``access`` (cloud access
    key ids), ``hex`` (24 or more hexadecimal digits), and ``github`` and ``npm`` tokens with a
    valid checksum.  Missing and empty texts give an empty array.
    """
    built = []

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(keyword_automaton())
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "", built[0])]
                          for t in texts], dtype=object)

    return scan(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
