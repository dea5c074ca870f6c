"""Byte-level BPE by prefix dynamic programming.

Byte-pair merges have a local property: a sequence of tokens is the encoding of its bytes exactly
if each neighbouring pair is the encoding of its own bytes.  So every prefix of a piece has one
valid last token, and the encoding of the whole piece is read off by walking back along these last
tokens.  The table of last tokens grows byte by byte, and an edit disturbs only the pieces near it.
Short pieces that a task meets for the first time fill their tables side by side, as numpy arrays.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .words import mixed

# The split pattern that the public rank files are published with.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters behind a piece that can still change where it ends ("re" behind "'").
LOOKAHEAD = 2
# The encoder forgets what it knows when it has more ids of pieces, or more pairs, than this.
CACHED_IDS, CACHED_PAIRS = 1_200_000, 400_000
# Pieces up to this many characters are encoded side by side.
SHORT_PIECE = 32
# Characters of text that are split at a time.
SLICE_CHARS = 1_000_000
# The array that looks up many pairs at once has 2**PAIR_BITS places.
PAIR_BITS = 20
START = -1


class Numbers(dict):
    """Numbers new keys as they are looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class PrefixEncoder:
    """Encodes and decodes text with a table of token ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()} | {START: b""}
        self.find = regex.compile(pattern)
        self.longest = max(map(len, ranks))
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()
        self.formed: dict[int, tuple] = {}
        self.pairs: dict[int, bool] = {}
        self.pair_at = np.full(1 << PAIR_BITS, np.iinfo(np.int64).min)
        self.stable_at = np.zeros(1 << PAIR_BITS, bool)
        self.forget_pieces()
        self.build_tree()
        self.build_edges()

    def forget_pieces(self) -> None:
        self.numbers, self.ids, self.ends = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def build_tree(self) -> None:
        """All beginnings of tokens as a tree: sorted steps (node and byte), where they lead, and the token there."""
        nodes, steps = {b"": 0}, {}
        for token in self.ranks:
            node = 0
            for end in range(1, len(token) + 1):
                step = (node << 8) + token[end - 1]
                node = steps[step] = nodes.setdefault(token[:end], len(nodes))
        self.steps = np.array(sorted(steps), np.int64)
        self.leads_to = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.token_at = np.array([self.ranks.get(start, START) for start in nodes], np.int64)
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = list(map(len, self.ranks))

    def build_edges(self) -> None:
        """The parts at the edges of all tokens, and the rank of each two tokens that together are one."""
        self.edge_parts = []
        for side in (0, 1):
            edges = [self.edges(token)[side] if token in self.tokens else [] for token in range(len(self.sizes))]
            columns = np.array([(self.ranks[part], since, until) for edge in edges for part, since, until in edge], np.int64)
            self.edge_parts.append((np.cumsum([0, *map(len, edges)]), columns))
        joints = sorted(((self.ranks[token[:i]] << 32) + self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                        for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks)
        self.joints, self.joint_ranks = np.array(joints or [(-1, 0)], np.int64).T.copy()

    def merge(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Join the neighbours of lowest joint rank, leftmost first, while there are any.

        With ``below``, only joints of a lower rank count.
        """
        none = len(self.ranks) + 1 if below is None else below
        parts = [data[i:i + 1] for i in range(len(data))]
        joint = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joint and (low := min(joint)) < none:
            i = joint.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            joint[i:i + 1] = []
            if i < len(joint):
                joint[i] = self.ranks.get(parts[i] + parts[i + 1], none)
            if i:
                joint[i - 1] = self.ranks.get(parts[i - 1] + parts[i], none)
        return parts

    def edges(self, token: int) -> tuple[list[tuple[bytes, int, int]], list[tuple[bytes, int, int]]]:
        """The parts that stand at the token's left and right edge while it is being merged.

        Each comes with the rank at which it is formed and the one at which it is merged further.
        """
        known = self.formed.get(token)
        if known is None:
            never = len(self.ranks) + 1
            known = self.formed[token] = ([], [])
            for side, edge in enumerate(known):
                part, until = self.tokens[token], never
                while part:
                    single = len(part) == 1
                    since = START if single else self.ranks[part]
                    edge.append((part, since, until))
                    part, until = b"" if single else self.merge(part, since)[-side], since
        return known

    def is_stable(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together are encoded as just these tokens.

        They are not if a part at the end of ``left`` would be merged with one at the start of
        ``right`` before either goes into its own token.
        """
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        joint = self.ranks.get
        stable = True
        for a, a_since, a_until in self.edges(left)[1]:
            for b, b_since, b_until in self.edges(right)[0]:
                rank = joint(a + b)
                if rank is not None and rank < a_until and rank <= b_until and a_since < b_until and b_since < a_until:
                    stable = False
        self.pairs[(left << 32) + right] = stable
        return stable

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of the encoding of every prefix of ``data``, by the prefix's length.

        Pass the list of a shorter prefix to go on from there.
        """
        last = last or [START]
        pairs, first = self.pairs, max(0, len(last) - self.longest)
        # Names the tokens that end at each byte, longest first; one of them is valid.
        for end, (token, size) in self.matcher.iter(data.decode("latin-1"), first):
            if end + 1 == len(last):
                left = last[end + 1 - size]
                known = pairs.get((left << 32) + token)
                if known or known is None and self.is_stable(left, token):
                    last.append(token)
        if len(last) <= len(data):
            raise ValueError(f"no token covers byte {data[len(last) - 1]}")
        return last

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern; a match that is itself a token stays whole."""
        data = piece.encode()
        if data in self.ranks:
            ids = (self.ranks[data],)
        else:
            last, end, back = self.last_tokens(data), len(data), []
            while end:
                back.append(last[end])
                end -= len(self.tokens[last[end]])
            ids = tuple(reversed(back))
        return ids

    def are_stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``is_stable`` for many pairs."""
        keys = (left << 32) + right
        places = (mixed(keys.view(np.uint64)) >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        stable, new = self.stable_at[places], np.flatnonzero((self.pair_at[places] != keys) & (left != START))
        stable[left == START] = True
        if len(new):
            _, first, same = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            (b_at, b), (a_at, a) = self.edge_parts
            a_from, b_from = a_at[left[first]], b_at[right[first]]
            width = b_at[right[first] + 1] - b_from
            combined = (a_at[left[first] + 1] - a_from) * width
            pair = np.repeat(np.arange(len(first)), combined)
            i = np.arange(len(pair)) - np.repeat(np.cumsum(combined) - combined, combined)
            (a, a_since, a_until), (b, b_since, b_until) = a[a_from[pair] + i // width[pair]].T, b[b_from[pair] + i % width[pair]].T
            joint = np.minimum(np.searchsorted(self.joints, (a << 32) + b), len(self.joints) - 1)
            rank = self.joint_ranks[joint]
            merges = ((self.joints[joint] == (a << 32) + b) & (rank < a_until) & (rank <= b_until)
                      & (a_since < b_until) & (b_since < a_until))
            answers = np.bincount(pair[merges], minlength=len(first)) == 0
            stable[new] = answers[same]
            # Of pairs that share a place, one is kept.
            _, kept = np.unique(places[first], return_index=True)
            self.pair_at[places[first[kept]]], self.stable_at[places[first[kept]]] = keys[first[kept]], answers[kept]
        return stable

    def encode_short(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short pieces, whose tables of last tokens grow together, and how many each has."""
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        data, number = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), size)
        stop = np.cumsum(size)
        # The table has a place for each piece's empty prefix, so a piece's places are shifted by its number.
        start = stop - size
        at, node, length, found = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(at):
            step = (node << 8) + data[at + length]
            i = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            leads = self.steps[i] == step
            at, node, length = at[leads], self.leads_to[i[leads]], length + 1
            token = self.token_at[node]
            ends = token != START
            found.append((at[ends], token[ends]))
            more = at + length < stop[number[at]]
            at, node = at[more], node[more]
        begin, token = (np.concatenate(column) for column in zip(*found))
        end = begin + self.sizes[token]
        column = end - start[number[begin]]
        order, bounds = np.argsort(column.astype(np.uint8), kind="stable"), np.cumsum(np.bincount(column))
        begin, end, token = (begin + number[begin])[order], (end + number[begin])[order], token[order]
        last = np.full(len(data) + len(texts), START)
        for low, high in zip(bounds, bounds[1:]):
            valid = low + np.flatnonzero(self.are_stable(last[begin[low:high]], token[low:high]))
            last[end[valid]] = token[valid]
        if np.count_nonzero(last == START) > len(texts):
            raise ValueError("no token covers some byte")
        piece, place, back = np.arange(len(texts)), stop + np.arange(len(texts)), []
        while len(piece):
            token = last[place]
            back.append((piece, token))
            place = place - self.sizes[token]
            more = place > start[piece] + piece
            piece, place = piece[more], place[more]
        piece, token = (np.concatenate(column)[::-1] for column in zip(*back))
        return token[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(texts))

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and keep their ids, in the order of their numbers."""
        texts = [piece.encode() for piece in pieces]
        # A piece that is itself a token stays whole.
        short = np.array([len(piece) <= SHORT_PIECE and text not in self.ranks for piece, text in zip(pieces, texts)])
        parts, counts = [], np.zeros(len(pieces), np.int64)
        for i in np.flatnonzero(~short).tolist():
            parts.append(self.encode_piece(pieces[i]))
            counts[i] = len(parts[-1])
        ids = np.zeros(0, np.int64)
        if short.any():
            ids, counts[short] = self.encode_short([texts[i] for i in np.flatnonzero(short).tolist()])
        both = np.zeros(counts.sum(), np.int32)
        of_short = np.repeat(short, counts)
        both[of_short], both[~of_short] = ids, list(chain.from_iterable(parts))
        self.ids = np.concatenate((self.ids, both))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        if len(self.ids) > CACHED_IDS:
            self.forget_pieces()
        split, known = [self.find.findall(text) for text in texts], len(self.numbers)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        if len(self.numbers) > known:
            self.learn(list(islice(self.numbers, known, None)))
        start = self.ends[number]
        ends = np.cumsum(np.concatenate(([0], self.ends[number + 1] - start)))
        ids = self.ids[np.repeat(start - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum(np.concatenate(([0], sizes)))])

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text with the ids of its pieces, for appending to and editing it cheaply."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.pieces: list[tuple[int, ...]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for piece in self.pieces for i in piece]

    def append(self, text: str) -> int:
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of ``text[start:end]``; returns how many pieces were encoded.

        Pieces that end well before the edit stand.  Splitting starts behind them and stops at the
        first boundary behind the edit that the old text has too.
        """
        ends = [*self.starts[1:], len(self.text)] if self.starts else []
        first = bisect_left(ends, start - LOOKAHEAD + 1)
        shift = len(new) - (end - start)
        behind = bisect_left(self.starts, end)
        old = {s + shift: i for i, s in enumerate(self.starts[behind:], behind)}
        self.text = self.text[:start] + new + self.text[end:]
        starts, pieces, rest = [], [], len(self.starts)
        for match in self.encoder.find.finditer(self.text, ends[first - 1] if first else 0):
            if match.start() in old and match.start() >= start + len(new):
                rest = old[match.start()]
                break
            starts.append(match.start())
            pieces.append(self.encoder.encode_piece(match.group()))
        self.starts = self.starts[:first] + starts + [s + shift for s in self.starts[rest:]]
        self.pieces = self.pieces[:first] + pieces + self.pieces[rest:]
        return len(pieces)


@lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> PrefixEncoder:
    """The encoder of a rank file's content: on each line a token in base64 and its rank.

    A worker keeps it, with its caches, from one task to the next.
    """
    lines = map(bytes.split, rank_file.splitlines())
    return PrefixEncoder({base64.b64decode(line[0]): int(line[1]) for line in lines if line})


def read_rank_file(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def token_ids(text: Column, rank_file: bytes) -> Column:
    """Ids of the whole text, without special tokens, as ``array<int>``; none for a null text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, counts, part, chars = encoder_of(rank_file), [], [np.zeros(1, np.int64)], [], 0
        for i, text in enumerate(texts, 1):
            part.append(text.as_py() or "")
            chars += len(part[-1])
            if chars >= SLICE_CHARS or i == len(texts):
                for done, found in zip((ids, counts), encoder.encode_all(part)):
                    done.append(found)
                part, chars = [], 0
        ends = np.cumsum(np.concatenate(counts))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids or counts), pa.int32()))

    return encode(text)


def token_bytes(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of ids stands for."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        encoder = encoder_of(rank_file)
        return pa.array([encoder.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col``, in place of a column of that name."""
    return docs.withColumn(ids_col, token_ids(F.col(text_col), rank_file))


def documents_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, for every document."""
    ranks = read_rank_file()
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    coded = encode_documents(docs, ranks).select("doc_id", "token_ids")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2(token_bytes(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
