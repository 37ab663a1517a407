"""Byte-pair encoding of whole corpora with a published word vocabulary.

The vocabulary file is in the JSON form of the ``tokenizers`` library: white space is dropped, text is
lower-cased, and a word's last symbol carries an end mark.  Merging runs in numpy over
many words at once instead of word by word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from stallwise.llm.staging import by_batch, corpus_table

WORD_VOCABULARY = "word_bpe_49k.json"
#: White space as the vocabulary's split rule knows it.
SPACE = r"\t-\r \x85   -     　"
#: Words remembered by one task; the memory is emptied when full.
REMEMBERED = 100_000
#: Bytes from which on a word is merged by itself.
LONG_WORD = 1_000
_NONE = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next unused one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.first = np.array([[vocab[s], vocab[s + mark]] for s in byte_symbols()], np.int64)
        self.base = len(self.names)
        pairs = np.array([(vocab[a] * self.base + vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])], np.int64)
        self.keys, self.ranks, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.made = self.merged[np.argsort(self.ranks)]
        self.known: dict[str, bytes] = {}
        self.words = self.marks = None

    def _compile(self) -> None:
        self.words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        self.marks = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special) or "(?!)")

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}, "words": None, "marks": None}

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers.

        All words' symbols lie in one array.  Each round finds every adjacent pair's rank by binary
        search, and merges in each word all occurrences of its lowest-ranked pair, left to right.
        Words without a known pair leave the array.
        """
        raw = [w.encode() for w in words]
        if any(len(r) >= LONG_WORD for r in raw):
            short = [w for w, r in zip(words, raw) if len(r) < LONG_WORD]
            rest = iter(self.merge(short) if short else [])
            return [self.merge_long(r) if len(r) >= LONG_WORD else next(rest) for r in raw]
        sizes = np.array([len(r) for r in raw])
        word = np.repeat(np.arange(len(raw)), sizes)
        last = np.zeros(len(word), np.int64)
        last[np.cumsum(sizes) - 1] = 1
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8), last]
        out: list[bytes] = [b""] * len(raw)
        while len(word):
            key = np.where(word[1:] == word[:-1], symbols[:-1] * self.base + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == key, self.ranks[at], _NONE), _NONE)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, heads)
            lengths = np.diff(np.append(heads, len(word)))
            done = lowest == _NONE
            if done.any():
                flat = symbols.astype("<u4").tobytes()
                for w, a, n in zip(word[heads[done]].tolist(), heads[done].tolist(), lengths[done].tolist()):
                    out[w] = flat[4 * a:4 * (a + n)]
            hit = rank == np.repeat(np.where(done, -1, lowest), lengths)
            place = np.flatnonzero(hit)
            if len(place):  # of overlapping equal pairs (a a a), every second one counts from the left
                begins = np.flatnonzero(np.append(True, np.diff(place) != 1))
                run = np.arange(len(place)) - np.repeat(begins, np.diff(np.append(begins, len(place))))
                place = place[run % 2 == 0]
                symbols[place] = self.merged[at[place]]
            keep = np.repeat(~done, lengths)
            keep[place + 1] = False
            symbols, word = symbols[keep], word[keep]
        return out

    def merge_long(self, raw: bytes) -> bytes:
        """Ids of one long word: the same rounds as in :meth:`merge`, but after the first, only pairs beside a merge are looked up.

        Places wait under the rank of the pair that begins there.  One whose pair has changed since is passed over.
        """
        n = len(raw)
        last = np.zeros(n, np.int64)
        last[-1] = 1
        symbols = self.first[np.frombuffer(raw, np.uint8), last]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive, rank = np.ones(n, bool), np.full(n, _NONE)

        def look_up(left: np.ndarray) -> np.ndarray:
            key = symbols[left] * self.base + symbols[after[left]]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank[left] = found = np.where(self.keys[at] == key, self.ranks[at], _NONE)
            return found

        look_up(np.arange(n - 1))
        order = np.argsort(rank, kind="stable")
        ranks, begins = np.unique(rank[order], return_index=True)
        waiting = {r: array("q", places.tobytes()) for r, places in zip(ranks.tolist(), np.split(order, begins[1:])) if r != _NONE}
        queue = list(waiting)
        heapify(queue)
        while queue:
            lowest = heappop(queue)
            place = np.unique(np.array(waiting.pop(lowest)))
            place = place[rank[place] == lowest]
            if len(place) > 1:  # of overlapping equal pairs, every second one counts from the left
                begins = np.flatnonzero(np.append(True, after[place[:-1]] != place[1:]))
                run = np.arange(len(place)) - np.repeat(begins, np.diff(np.append(begins, len(place))))
                place = place[run % 2 == 0]
            gone = after[place]
            symbols[place] = self.made[lowest]
            alive[gone] = False
            rank[gone] = rank[place] = _NONE
            after[place] = beyond = after[gone]
            inside = beyond < n
            before[beyond[inside]] = place[inside]
            left = np.concatenate([before[place], place[inside]])
            left = left[left >= 0]
            for r, p in zip(look_up(left).tolist(), left.tolist()):
                if r != _NONE:
                    if r not in waiting:
                        waiting[r] = array("q")
                        heappush(queue, r)
                    waiting[r].append(p)
        return symbols[alive].astype("<u4").tobytes()

    def encode_bytes(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        if self.words is None:
            self._compile()
        split: list[list[str | int]] = []
        fresh: set[str] = set()
        for text in texts:
            words: list[str | int] = []
            for part in self.marks.split(text) if text and "<|" in text else [text or ""]:
                if part in self.special:
                    words.append(part)
                elif part:  # each character is lower-cased by itself, so a final capital sigma is no exception
                    words += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            split.append(words)
            fresh.update(words)
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
        self.known.update((t, i.to_bytes(4, "little")) for t, i in self.special.items())
        if missing := [w for w in fresh if w not in self.known]:
            self.known.update(zip(missing, self.merge(missing)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_bytes([text])[0], "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as the vocabulary writes them, joined by blanks: the file names no other way to decode."""
        return " ".join(map(self.names.__getitem__, ids))


def vocabulary(path: str | None = None) -> WordBpe:
    """The vocabulary in the file ``path``; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    return WordBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def encode_documents(docs: DataFrame, bpe: WordBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with its text column replaced by ``ids_col``, an array of token ids (empty for a null text).

    A column already called ``ids_col`` is replaced too.
    """
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = bpe.encode_bytes(batch.column(len(rest)).to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*rest, ids_col])

    schema = docs.select(*[f"`{c}`" for c in rest]).schema.add(ids_col, ArrayType(IntegerType()))
    return docs.select(*[f"`{c}`" for c in rest], f"`{text_col}`").mapInArrow(by_batch(encode, len(rest)), schema)


def token_digests(docs: DataFrame, bpe: WordBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids_sha, text_sha = [], [], []
        for ids in bpe.encode_bytes(batch.column(1).to_pylist()):
            counts.append(len(ids) // 4)
            ids_sha.append(hashlib.sha256(ids).hexdigest())
            text_sha.append(hashlib.sha256(bpe.decode(np.frombuffer(ids, "<u4").tolist()).encode()).hexdigest())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                                          names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.select(id_col).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select(id_col, text_col).mapInArrow(by_batch(digest), schema)


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of ``documents`` with the word vocabulary."""
    return token_digests(corpus_table(spark, root, "documents"), vocabulary())
