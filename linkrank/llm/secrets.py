"""Secrets in texts: keyword prefilter, anchored patterns near hits, checksums.

One Aho-Corasick automaton passes over a text and finds every place where a
secret could begin: the names that credentials are assigned to, the fixed
prefixes of access keys and tokens, and runs of hexadecimal digits.  Patterns
are tried only there, so ordinary prose costs one pass and no backtracking.

Kinds of spans, in the order they sort at equal starts:

* ``assign`` - a value of at least 6 characters assigned to a password-like name;
* ``access`` - an access key id, ``AKIA`` and at least 16 more characters;
* ``hex`` - at least 24 lower-case hexadecimal digits;
* ``checked`` - a prefixed token whose last six characters are the base-62 CRC-32
  of the part before them, so a random look-alike is not reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

KINDS = ("assign", "access", "hex", "checked")
# Names that a credential is assigned to.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Prefixes of tokens that carry their own checksum.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

Span = tuple[int, int, str]


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def build_automaton():
    """Automaton over all keywords; each carries its pattern's kind and its length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in NAMES:
        automaton.add_word(word, ("assign", len(word)))
    automaton.add_word("akia", ("access", 4))
    for word in CHECKED_PREFIXES:
        automaton.add_word(word, ("checked", 4))
    # Any run of 24 hexadecimal digits contains one of these.
    for n in range(1 << 16):
        word = f"{n:04x}"
        automaton.add_word(word, ("hex", 4))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton) -> list[Span]:
    """All spans ``(start, end, kind)`` in code points, by start and kind order.

    Within a kind, matches are leftmost and do not overlap; a match that is too
    short still uses up its characters.
    """
    if not text:
        return []
    # Lower-cases ASCII only, so positions stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    done = dict.fromkeys(KINDS, 0)
    found: list[Span] = []
    hits = sorted((at - size + 1, kind) for at, (kind, size) in automaton.iter(lowered))
    for start, kind in hits:
        if start < done[kind]:
            continue
        if kind == "hex":
            while start > done[kind] and text[start - 1] in "0123456789abcdef":
                start -= 1
            match = HEX.match(text, start)
            keep = match and match.end() - start >= MIN_HEX
        elif kind == "assign":
            match = ASSIGN.match(text, start)
            keep = match and len(match[2]) >= MIN_VALUE
        elif kind == "access":
            match = ACCESS.match(text, start)
            keep = match and match.end() - start >= MIN_ACCESS
        else:
            match = CHECKED.match(text, start)
            keep = match and checksum62(match[1]) == match[2]
        if match:
            done[kind] = match.end()
            if keep:
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def secret_spans(text: str | Column) -> Column:
    """Column of the secrets in a text, see ``find_secrets``; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            yield pa.array(
                [
                    [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "", automaton)]
                    for t in batch
                ],
                kind,
            )

    return spans(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern kind, a digest of those spans, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(F.filter("found", lambda s: s.kind != "checked")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        count("checked"),
    )
