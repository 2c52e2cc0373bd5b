"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

Works with tokenizers that drop white space: no token spans it, so a text is the
sequence of its words' tokens and each distinct word is encoded only once per task.
They must also part letters from punctuation and ignore case, so that a word has the
same tokens at a sentence's start, inside it and at its end.

Very long texts are cut in halves, and those again, down to leaves that are encoded
in parallel on the cluster.  A cut may fall inside a word, so the tokens around
every join are then put right: the text of some tokens on both sides is encoded
anew, and the window grows until it agrees with a token of the left part before the
join and one of the right part after it.  A byte-pair encoding is right exactly if
every two neighbouring tokens are the encoding of their joint text, so agreeing on
one token at each end makes the joined sequence that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LEAF_CHARS = 1 << 16
# Tokens on either side of a join in its first window; more than the characters of
# any special token, so a special token that was cut lies within the window.
WINDOW_TOKENS = 16
# Words a task remembers; the table starts afresh when full.
WORDS_KEPT = 300_000
# Marks after a Latin letter or digit; white space in front of them changes no token.  Some
# letters of other scripts turn into a letter and an accent, which would belong to the marks.
CLOSING_MARKS = re.compile("(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ])[.,;:!?*$]+")

Tokens = tuple[list[int], list[int], list[int]]  # ids, starts, ends


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable(dict):
    """Per word: its token ids, those as text, and their decoded text."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = _tokenizer(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("A b.,", "a", "b", ".,")]
        if ids[0] != ids[1] + ids[2] + ids[3] or self.tokenizer.decoder is not None:
            raise ValueError("the tokenizer must drop white space, part marks, ignore case and have no decoder of its own")

    def words(self, text: str) -> list[str]:
        """The words of ``text``, all of them in the table."""
        # Bytes have only A to Z lower-cased.  Special tokens are told by case, so none may come or go.
        lower = text.encode().lower().decode()
        if all(lower.count(token) == text.count(token) for token in self.special):
            text = lower
        text = CLOSING_MARKS.sub(r" \g<0>", text)
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = [w for w in set(words) if w not in self]
        if new:
            if len(self) + len(new) > WORDS_KEPT:
                self.clear()
                new = list(set(words))
            for word, code in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                # Tuples of plain values, which the garbage collector need not visit again.
                ids = tuple(code.ids)
                self[word] = (
                    ids,
                    " ".join(map(str, ids)),
                    self.tokenizer.decode(ids, skip_special_tokens=False) if ids else "",
                )
        return words


def encode_leaf(text: str, tokenizer, offset: int = 0) -> Tokens:
    """Token ids of ``text`` with their first and last character positions, from ``offset``."""
    code = tokenizer.encode(text, add_special_tokens=False)
    return list(code.ids), [offset + a for a, _ in code.offsets], [offset + b for _, b in code.offsets]


def join_tokens(left: Tokens, right: Tokens, text: str, tokenizer, offset: int = 0) -> Tokens:
    """Tokens of the whole span that ``left`` and ``right`` cover side by side.

    ``text`` holds at least that span and begins at position ``offset``.
    """
    if not left[0] or not right[0]:
        # A side without tokens can still hold characters that belong to the other side's word.
        return encode_leaf(text, tokenizer, offset)
    join, size = right[1][0], WINDOW_TOKENS
    while True:
        whole = size >= len(left[0]) and size >= len(right[0])
        if whole:
            return encode_leaf(text, tokenizer, offset)
        first, last = max(0, len(left[0]) - size), min(size, len(right[0]))
        begin = left[1][first] if first else offset
        end = right[2][last - 1] if last < len(right[0]) else offset + len(text)
        middle = encode_leaf(text[begin - offset : end - offset], tokenizer, begin)
        at = {token: n for n, token in enumerate(zip(*middle))}
        # The last token before the join, and the first one after it, that both sides have.
        old = next((n for n in range(len(left[0]) - 2, first - 1, -1) if (left[0][n], left[1][n], left[2][n]) in at), None)
        new = next((n for n in range(1, last) if (right[0][n], right[1][n], right[2][n]) in at), None)
        if first == 0 and old is None:
            old, start = -1, 0
        elif old is not None:
            start = at[left[0][old], left[1][old], left[2][old]] + 1
        if last == len(right[0]) and new is None:
            new, stop = last, len(middle[0])
        elif new is not None:
            stop = at[right[0][new], right[1][new], right[2][new]]
        if old is not None and new is not None and start <= stop and (old < 0 or left[2][old] <= join):
            return tuple(a[: old + 1] + m[start:stop] + b[new:] for a, m, b in zip(left, middle, right))
        size *= 2


def join_tree(leaves: list[tuple[str, Tokens]], tokenizer) -> list[int]:
    """Token ids of the text made of ``leaves`` (text and tokens each), joined pair by pair."""
    while len(leaves) > 1:
        joined = []
        for n in range(0, len(leaves) - 1, 2):
            (a, left), (b, right) = leaves[n], leaves[n + 1]
            moved = (right[0], [s + len(a) for s in right[1]], [e + len(a) for e in right[2]])
            joined.append((a + b, join_tokens(left, moved, a + b, tokenizer)))
        leaves = joined + leaves[len(leaves) - len(leaves) % 2 :]
    return leaves[0][1][0] if leaves else []


def encode_whole(text: str, tokenizer, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text`` by the tree, in this process."""
    parts = [text[a : a + leaf_chars] for a in range(0, len(text), leaf_chars)]
    return join_tree([(p, encode_leaf(p, tokenizer)) for p in parts], tokenizer)


RESULT = {
    "token_ids": ("array<int>", pa.list_(pa.int32())),
    "n_tokens": ("bigint", pa.int64()),
    "ids_sha256": ("string", pa.string()),
    "decoded": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
}


def _result(outputs: tuple[str, ...], pieces: list[tuple[Sequence[int], str, str]]) -> dict:
    """The asked outputs of a text whose words have the given ids, id texts and decoded texts."""
    row = {}
    if "token_ids" in outputs:
        row["token_ids"] = [i for p in pieces for i in p[0]]
    if "n_tokens" in outputs:
        row["n_tokens"] = sum(len(p[0]) for p in pieces)
    if "ids_sha256" in outputs:
        row["ids_sha256"] = sha256(" ".join([p[1] for p in pieces]).encode()).hexdigest()
    if "decoded" in outputs or "decoded_sha256" in outputs:
        decoded = " ".join([p[2] for p in pieces])
        row["decoded"] = decoded
        row["decoded_sha256"] = sha256(decoded.encode("utf-8", "replace")).hexdigest()
    return {name: row[name] for name in outputs}


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    outputs: tuple[str, ...] = ("token_ids", "n_tokens"),
    *,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """``doc_id`` and the asked ``outputs`` of every row's ``text``, encoded whole.

    ``outputs``: ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces), ``decoded`` and ``decoded_sha256``.  Special tokens are recognised in the
    text and none are added.  Null texts count as empty and have no tokens; repeated
    rows are encoded each.  The tokenizer file is read here and shipped to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    fields = ", ".join(f"{name} {RESULT[name][0]}" for name in outputs)
    kind = pa.struct([(name, RESULT[name][1]) for name in outputs])

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(definition)
        for batch in batches:
            rows = []
            for value in batch:
                words = table.words(value.as_py() or "")
                rows.append(_result(outputs, [p for p in map(table.__getitem__, words) if p[0]]))
            yield pa.array(rows, kind)

    @F.arrow_udf("struct<ids:array<int>,starts:array<int>,ends:array<int>>")
    def leaf_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition)
        ints = pa.list_(pa.int32())
        for batch in batches:
            rows = [dict(zip(("ids", "starts", "ends"), encode_leaf(v.as_py(), tokenizer))) for v in batch]
            yield pa.array(rows, pa.struct([("ids", ints), ("starts", ints), ("ends", ints)]))

    def join_leaves(leaves: pd.DataFrame) -> pd.DataFrame:
        tokenizer = _tokenizer(definition)
        leaves = leaves.sort_values("leaf")
        ids = join_tree(
            [
                (r.part, (list(r.tokens["ids"]), list(r.tokens["starts"]), list(r.tokens["ends"])))
                for r in leaves.itertuples()
            ],
            tokenizer,
        )
        ids = [int(i) for i in ids]
        piece = (ids, " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        return pd.DataFrame([{"doc_id": leaves.doc_id.iloc[0]} | _result(outputs, [piece])])

    rows = documents.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > leaf_chars
    short_rows = rows.where(~long).select("doc_id", encode("text").alias("code")).select("doc_id", "code.*")
    leaves = (
        rows.where(long)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("leaf", F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / leaf_chars).cast("int"))))
        .select("row", "doc_id", "leaf", F.substring("text", F.col("leaf") * leaf_chars + 1, F.lit(leaf_chars)).alias("part"))
        .repartition("row", "leaf")
        .withColumn("tokens", leaf_tokens("part"))
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return short_rows.unionByName(
        leaves.groupBy("row").applyInPandas(join_leaves, f"doc_id {id_type}, {fields}")
    )


def encode_table(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(documents, path, ("n_tokens", "ids_sha256", "decoded_sha256"))
