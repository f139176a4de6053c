"""Secrets in documents: fixed patterns, and strings that compression finds new.

A string near a word such as "credential" is compressed with a dictionary that
holds common identifiers and the text around it. What such a dictionary can't
shorten is neither code nor prose, and is reported too. From there the search
goes on, so that a secret over many lines is found to its end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from hashlib import sha256
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]+")
#: Shortest value after an assignment, access key and run of hexadecimal digits.
SHORTEST = {"assign": 12, "access": 18, "hex": 16}

#: Words that make a string beside them suspicious, and how far they, and each string found new, reach.
SENSITIVE = ("credential", "bearer", "authorization", "private", "passphrase", "signature", *ASSIGN_WORDS)
REACH = 48
SHORTEST_NOVEL = 20
CANDIDATE = re.compile(f"[A-Za-z0-9+/_=-]{{{SHORTEST_NOVEL},}}")
#: A line of Base64 right below another, in plain text or in a quoted string with "\n", and the footer of a key below it.
_BREAK = r"(?:\r?\n[ \t]*|(?:\\r)?\\(?=n))"
LINE = re.compile(rf"""{_BREAK}([A-Za-z0-9+/]+={{0,2}})(?![^\s\\"'`,;])({_BREAK}n?-----END)?""")
#: A word or number, which may stand below a secret without being its last line.
PLAIN = re.compile("[A-Z]?[a-z]*|[A-Z]+|[0-9]+")
#: Text on either side that joins the dictionary.
AROUND = 400
#: Compressed bytes that each character adds, from which a string counts as new.
NOVEL = 0.7
IDENTIFIERS = (
    "authorization bearer credential private public certificate signature passphrase password username account "
    "config settings environment variable default value string number object array function return import export "
    "client server request response header content length session cookie storage bucket region endpoint address "
    "get_value set_value user_id client_id access_token refresh_token secret_key api_key created_at updated_at "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 example placeholder your-key-here xxxxxxxxxxxx"
)

_HEX = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))

Span = tuple[int, int, int]


def _base_spans(text: str, lower: str) -> list[Span]:
    """(start, kind, end) of all that the fixed patterns find."""
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST["assign"]]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST["access"]]
    # One byte per character, 1 for hexadecimal digits: long runs are then found by plain search.
    digits = text.encode("latin-1", "replace").translate(_HEX)
    run, end = b"1" * SHORTEST["hex"], 0
    while (start := digits.find(run, end)) >= 0:
        end = digits.find(b"0", start)
        end = len(text) if end < 0 else end
        spans.append((start, 2, end))
    return sorted(spans)


def _added_bytes(text: str, start: int, end: int) -> float:
    """Bytes that the string adds for each of its characters once its surroundings are known, without copies of itself."""
    # A copy may stand under another name: of "_key=abc" only "abc" counts.
    value = max(text[start:end].split("="), key=len).strip("+/_-")
    # Copies that the border of the surroundings cuts are read whole; blanks in their place keep all positions.
    wide = AROUND + len(value)
    before, after = (
        part.replace(value, " " * len(value)) if value else part for part in (text[max(0, start - wide) : start], text[end : end + wide])
    )
    known = f"{IDENTIFIERS} {before[-AROUND:]} {after[:AROUND]}".encode("utf-8", "replace")
    primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))) / (end - start)


def _lines_below(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The other lines of a secret that begins with this one: all of its length, and a shorter last one."""
    lines: list[tuple[int, int]] = []
    size = end - start
    while line := LINE.match(text, end):
        left = size - len(line[1])
        if left < 0 or left and not line[2] and (not lines or PLAIN.fullmatch(line[1])):
            break
        lines.append(line.span(1))
        end = line.end(1)
        if left:
            break
    return lines


def _novel_spans(text: str, lower: str, base: list[Span]) -> list[Span]:
    """Strings of letters and digits beside a sensitive word that compression can't explain, outside all base spans."""
    if len(lower) != len(text):  # a few characters change their length in lower case
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words: set[int] = set()  # where sensitive words end
    for word in SENSITIVE:
        at = lower.find(word)
        while at >= 0:
            words.add(at + len(word))
            at = lower.find(word, at + len(word))
    beside = sorted(words)
    tried: dict[tuple[int, int], bool] = {}
    found: set[tuple[int, int]] = set()
    run_start = run_end = 0  # the string searched last, so that a long one is read to its end only once
    for at in beside:
        start, stop = at, at + REACH
        while m := CANDIDATE.search(text, start, stop + SHORTEST_NOVEL):
            if not run_start <= m.start() < run_end:
                run_start, run_end = CANDIDATE.match(text, m.start()).span()
            span = m.start(), run_end
            # What follows a string found before has been searched from there, and so has one with another such word in it.
            if span in found or bisect_right(beside, run_end - SHORTEST_NOVEL) > bisect_right(beside, m.start()):
                break
            start = run_end
            if span not in tried:
                value = text[m.start() : run_end]
                mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
                tried[span] = mixed and _added_bytes(text, *span) >= NOVEL
            if tried[span]:
                lines = [span, *_lines_below(text, *span)]
                found.update(lines)
                start = lines[-1][1]
                stop = start + REACH
    starts = [start for start, _, _ in base]
    ends = [0, *accumulate((end for _, _, end in base), max)]
    return sorted((start, 3, end) for start, end in found if ends[bisect_left(starts, end)] <= start)


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans (start, index of the kind, end) of the fixed patterns, and those that only compression finds."""
    text = text or ""
    lower = text.lower()
    base = _base_spans(text, lower)
    return base, _novel_spans(text, lower, base) if any(w in lower for w in SENSITIVE) else []


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, with commas between them."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame) -> DataFrame:
    """Count and list the secrets of each document (doc_id, text); null texts count as empty.

    Returns doc_id, n_assign, n_access, n_hex and base_sha256 (a digest of the list of pattern findings), n_novel, and
    spans (the list of all findings, in characters of the whole text).
    """

    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, novel = find_spans(text)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, sha256(listed(base).encode()).hexdigest(), len(novel), listed(base + novel)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "n_novel", "spans"])

    columns = "n_assign long, n_access long, n_hex long, base_sha256 string, n_novel long, spans string"
    return docs.select("doc_id", F.pandas_udf(report, columns)("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the column text by ``mark``; all other text and columns stay. Null texts stay null."""

    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base, novel = find_spans(text)
            kept, at = [], 0
            for start, _, end in sorted(base + novel):
                if end > at:  # findings may overlap
                    if start >= at:
                        kept += [text[at:start], mark]
                    at = end
            out.append("".join(kept) + text[at:] if kept else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
