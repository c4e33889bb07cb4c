"""Byte-level BPE over ranked tokens, by dynamic programming on prefixes.

The encoding of a byte string ends in exactly one token, and what precedes that token is the
encoding of the shorter prefix. So it is enough to store the last token of every prefix: a token
that ends the prefix is the right one if the last token of what it leaves and the token itself stay
apart when their bytes are encoded together. Appending bytes only adds entries for the new
prefixes, and words that start alike share theirs. A text is cut by the split pattern of its
vocabulary first; after an edit, only the pieces around it are cut and encoded again.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import Memo, append_columns, take_over

#: How the vocabularies' texts are cut into pieces before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An appended or changed character can alter the cut of so many pieces before it ("'", "r" and then "e").
REACH = 2
#: Prefixes up to this length are remembered across pieces.
SHARED_BYTES = 32
#: So many pieces and prefixes are remembered each.
REMEMBERED = 1 << 19


class PrefixEncoder:
    """Encodes pieces and texts with the ranks of one vocabulary (bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, remembered: int = REMEMBERED):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        self.pattern = regex.compile(pattern)
        self.apart = Memo(self._stay_apart, 1 << 18)
        self.last = Memo(self._last_token, remembered)
        self.pieces = Memo(lambda piece: array("i", self.encode_piece(piece.encode("utf-8", "replace"))).tobytes(), remembered)

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging the joined bytes by rank gives the two tokens back."""
        joined = pair[0] + pair[1]
        if joined in self.ranks:
            return False
        parts = [joined[i : i + 1] for i in range(len(joined))]
        while len(parts) > 1:
            merged = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            best = min(merged)
            if best == len(self.tokens):
                break
            at = merged.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [*pair]

    def _last_token(self, prefix: bytes) -> bytes:
        """The token that ends the encoding of ``prefix``, as the vocabulary's own object, so that no copies are kept."""
        ranks = self.ranks
        for begin in range(max(0, len(prefix) - self.longest), len(prefix)):
            if prefix[begin:] in ranks:
                token = self.tokens[ranks[prefix[begin:]]]
                if not begin or self.apart[self.last[prefix[:begin]], token]:
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def extend(self, piece: bytes, last: list[bytes]) -> list[bytes]:
        """Add to ``last``, the last tokens of the prefixes of ``piece`` known so far, those of all longer ones."""
        ranks = self.ranks
        for end in range(len(last), len(piece) + 1):
            for begin in range(max(0, end - self.longest), end):
                if piece[begin:end] in ranks:
                    token = self.tokens[ranks[piece[begin:end]]]
                    if not begin or self.apart[last[begin], token]:
                        last.append(token)
                        break
        return last

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece, which the pattern does not cut. Short prefixes are remembered for other pieces."""
        last = self.extend(piece, [b""]) if len(piece) > SHARED_BYTES else None
        ids = []
        while piece:
            token = last[len(piece)] if last else self.last[piece]
            ids.append(self.ranks[token])
            piece = piece[: -len(token)]
        return tuple(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.pattern.findall(text))), np.int32)

    def forget(self) -> None:
        """Drop what was worked out for single pieces and prefixes."""
        for known in (self.pieces, self.last, self.apart):
            known.clear()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def replace(self, pieces: list[str], start: int, end: int, new: str) -> list[str]:
        """Pieces of a text after its characters ``start`` to ``end`` became ``new``.

        ``pieces`` is how the text was cut. Only pieces near the change are cut again: from a little
        before it to the first old boundary after it. ``start`` and ``end`` at the end of the text append.
        """
        offsets = list(np.cumsum([0, *map(len, pieces)]))
        first = max(0, int(np.searchsorted(offsets, start, "right")) - 1 - REACH)
        text = "".join(pieces)
        changed = text[offsets[first] : start] + new + text[end:]
        after = start - offsets[first] + len(new)
        old = {offset - end + after: i for i, offset in enumerate(offsets) if offset >= end}
        cut = []
        for match in self.pattern.finditer(changed):
            if match.start() >= after and match.start() in old:
                return pieces[:first] + cut + pieces[old[match.start()] :]
            cut.append(match.group())
        return pieces[:first] + cut


@lru_cache(maxsize=2)
def encoder(content: bytes, remembered: int = REMEMBERED) -> PrefixEncoder:
    """The encoder of a rank file's content; one is kept for the life of a worker process."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in lines}, remembered=remembered)


def rank_file(path: str | None = None) -> bytes:
    """Content of a rank file, by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids", remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with the token ids of every whole text as ``ids`` (array of int).

    A null or empty text has no ids. Special tokens' strings are ordinary text. A column that is
    already called ``ids`` is replaced. With fewer pieces ``remembered``, tasks need less memory and more time.
    """
    content = docs.sparkSession.sparkContext.broadcast(rank_file(ranks))

    def make():
        known = encoder(content.value, remembered)
        encode = known.encode
        take_over(known.forget)

        def compute(texts):
            rows = [encode(t or "") for t in texts.to_pylist()]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))]

        return compute

    return append_columns(docs, text, f"`{ids}` array<int>", make)


def decode_ids(df: DataFrame, ranks: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for as ``decoded``; null ids give no bytes."""
    content = df.sparkSession.sparkContext.broadcast(rank_file(ranks))

    def make():
        decode = encoder(content.value).decode
        return lambda rows: [pa.array([decode(r or ()) for r in rows.to_pylist()], pa.binary())]

    return append_columns(df, ids, f"`{decoded}` binary", make)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs).drop("text")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
