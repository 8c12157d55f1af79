"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The encoding of any prefix of a piece ends in exactly one token, and that token
fits the last token of the prefix before it: the two together encode to
themselves.  Storing the last token of each prefix therefore gives the encoding
by walking backwards, lets bytes be appended without looking back further than
one token, and after an edit only the changed bytes and the few after them are
worked out again.

Defined results: a null text counts as empty and has no tokens; rows are
encoded one by one, repeated ones included.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches, shared_value

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_BYTES = 48 << 20
ENTRY_BYTES = 200
CACHED_PAIRS = 500_000
OUTPUT_BYTES = 8 << 20
RUN_CHARS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PrefixCoder:
    """Last valid token of every prefix, for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.size = max(ranks.values(), default=-1) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        # Every ending of a token, with the token's rank where it is one itself.
        self._endings = {token[k:]: -1 for token in ranks for k in range(1, len(token))} | ranks
        self._fits: dict[int, bool] = {}
        self._whole: dict[int, bool] = {}
        self._made_of: dict[int, tuple[int, int] | None] = {}

    def _merge(self, data: bytes, left: int = 1) -> list[bytes]:
        """Join the adjacent pair of lowest rank until ``left`` parts or no pair is left."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > left:
            rank, k = min((self.ranks.get(a + b, self.size), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.size:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self._made_of:
            parts = self._merge(self.bytes_of[token], 2)
            self._made_of[token] = tuple(self.ranks[p] for p in parts) if len(parts) == 2 else None
        return self._made_of[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay these two tokens.

        Merges run by ascending rank, leftmost first.  Undoing them from the last
        one shows each pair of parts that ever met at the border; the tokens stay
        apart if no such pair had its turn before one of its parts was used up.
        """
        key = left * self.size + right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= CACHED_PAIRS:
                self._fits.clear()
            known = self._fits[key] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        used_up = self.size
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], self.size) < used_up:
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or (of_left is not None and left > right):
                used_up, left = left, of_left[1]
            else:
                used_up, right = right + 1, of_right[0]

    def reachable(self, token: int) -> bool:
        known = self._whole.get(token)
        if known is None:
            known = self._whole[token] = len(self._merge(self.bytes_of[token])) == 1
        return known

    def extend(self, data: bytes, last: list[int], stop: int | None = None) -> None:
        """Append the last tokens of the prefixes up to ``stop`` bytes to ``last``."""
        endings, fits, known = self._endings.get, self.fits, self._fits.get
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            for start in range(end - 1, -1, -1):
                token = endings(data[start:end])
                if token is None:
                    raise ValueError(f"no token ends at byte {end}: the vocabulary lacks a single byte")
                if token < 0:
                    continue
                if not start:
                    good = self.reachable(token)
                else:
                    good = known(last[start - 1] * self.size + token)
                    if good is None:
                        good = fits(last[start - 1], token)
                if good:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}: the vocabulary lacks a single byte")

    def replace(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Put ``new`` in place of ``data[start:stop]`` and mend the last tokens.

        Work stops once as many prefixes as the longest token has bytes are as
        before, since nothing later can then differ.
        """
        text = data[:start] + new + data[stop:]
        mended, shift, same = last[:start], len(new) - (stop - start), 0
        while len(mended) < len(text):
            self.extend(text, mended, len(mended) + 1)
            end = len(mended)
            before = end - shift
            inside = end > start + len(new) and last[before - 1] == mended[-1]
            same = same + 1 if inside else 0
            if same >= self.longest:
                return text, mended + last[before:]
        return text, mended

    def tokens(self, last: list[int]) -> list[int]:
        """Walk back from the last prefix."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes_of[last[end - 1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Tokens of one piece; a piece that is a token is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        last: list[int] = []
        self.extend(data, last)
        return self.tokens(last)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class PieceIds(dict):
    """Ids of pieces as little-endian bytes, worked out once while they are kept."""

    def __init__(self, coder: PrefixCoder):
        super().__init__()
        self.coder, self.held = coder, 0

    def learn(self, pieces: set[str]) -> None:
        """Work out the pieces not yet known, in order, so that each starts from
        the last tokens of the prefix it shares with the one before it."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        before, last, coder = b"", [], self.coder
        for data, piece in sorted((p.encode("utf-8"), p) for p in pieces.difference(self)):
            if data in coder.ranks:
                ids = [coder.ranks[data]]
            else:
                del last[len(os.path.commonprefix((before, data))):]
                coder.extend(data, last)
                before, ids = data, coder.tokens(last)
            self[piece] = struct.pack(f"<{len(ids)}I", *ids)
            self.held += ENTRY_BYTES + len(data) + 4 * len(ids)


def text_runs(column) -> Iterator[list[str]]:
    """Whole texts of a column in lists of about ``RUN_CHARS`` characters; null is empty."""
    run, size = [], 0
    for text in column:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                     with_ids: bool = True) -> DataFrame:
    """Encode every whole text of ``docs(doc_id, text)`` and decode it again.

    Returns doc_id, n_tokens, SHA-256 of the ids and of the decoded bytes, whether
    the decoded bytes are the text's, and with ``with_ids`` the ids themselves as
    little-endian unsigned 32-bit integers.
    """
    shared = shared_value(docs.sparkSession, ranks)

    def make():
        coder, split = PrefixCoder(shared.value), regex.compile(pattern).findall
        pieces = PieceIds(coder)

        def work(batch):
            names, first, held = batch.column("doc_id"), 0, 0
            rows: list[tuple] = []

            def done():
                columns = dict(zip(("n_tokens", "ids_sha256", "decoded_sha256", "exact", "ids"), zip(*rows)))
                if not with_ids:
                    del columns["ids"]
                return {"doc_id": names.slice(first, len(rows))} | {k: list(v) for k, v in columns.items()}

            for texts in text_runs(batch.column("text")):
                split_texts = [split(text) for text in texts]
                pieces.learn(set().union(*split_texts))
                for text, own in zip(texts, split_texts):
                    ids = b"".join(map(pieces.__getitem__, own))
                    decoded = coder.decode(np.frombuffer(ids, dtype="<u4").tolist())
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                                 decoded == text.encode("utf-8"), ids if with_ids else None))
                    held += len(ids)
                if held > OUTPUT_BYTES:
                    yield done()
                    first, held, rows = first + len(rows), 0, []
            if rows:
                yield done()
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
                       + (", ids binary" if with_ids else ""))
