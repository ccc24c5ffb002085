"""Secrets in texts: a keyword automaton, patterns anchored at its hits, then checksums.

One Aho-Corasick pass over a text finds every keyword that can open a secret.  The
pattern of a kind is tried only where one of its keywords starts, from left to right and
never inside an earlier match, which gives what a search of the whole text would.  Bare
hexadecimal keys have no keyword: every eighth character is looked at, and a run of 24
must show three hexadecimal ones in a row there.  Token formats that embed a CRC-32 are
reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_SAMPLE = re.compile(r"[0-9a-f]{3,}")
_GITHUB = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_HEX_STEP, _ACCESS_LEAST, _VALUE_LEAST = 8, 20, 6
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum62(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits, as such tokens end."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


_PATTERNS = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= _VALUE_LEAST),
    "access": (_ACCESS, lambda m: m.end() - m.start() >= _ACCESS_LEAST),
    "github": (_GITHUB, lambda m: checksum62(m[1]) == m[2]),
    "npm": (_NPM, lambda m: checksum62(m[1]) == m[2]),
}


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _hex_runs(text: str):
    """Runs of hexadecimal digits; the characters looked at before and after a hit are none, so no run crosses its range."""
    for hit in _HEX_SAMPLE.finditer(text[::_HEX_STEP]):
        for m in _HEX.finditer(text, max(0, (hit.start() - 1) * _HEX_STEP + 1), hit.end() * _HEX_STEP):
            yield "hex", m.start(), m.end()


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start, then in the order of KINDS; null has none."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # only this letter grows when lower-cased
        lower = text.replace("İ", "i").lower()
    found, done = list(_hex_runs(text)), dict.fromkeys(_KEYWORDS, 0)
    for last, (kind, length) in _automaton().iter(lower):
        start = last - length + 1
        if start >= done[kind]:
            pattern, holds = _PATTERNS[kind]
            if m := pattern.match(text, start):
                done[kind] = m.end()
                if holds(m):
                    found.append((kind, start, m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """Each text's secrets as an array of (kind, start, end): code points, end exclusive; empty for null."""
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(t)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mark`` and ``n_chars`` counted anew; other columns and all rows stay."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            kept, at = [], 0
            for _, start, end in spans_of(text):
                if start >= at:
                    kept += [text[at:start], mark]
                at = max(at, end)
            out.append(text if not at else "".join([*kept, text[at:]]))
        return pa.array(out, pa.string())

    docs = docs.withColumn("text", redact("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
