"""Byte-pair encoding and decoding of whole texts by speculation and verification.

A merge-based encoder replays merges one by one.  Here the distinct new words
of a batch are first cut greedily into the longest vocabulary entries, all
words in lockstep.  A cut equals the merge result exactly when no merge would
ever have joined two neighbouring tokens, which is tested for every adjacent
pair at once.  Only words with a failing pair are merged step by step.

Vocabulary files are the JSON files of the ``tokenizers`` library, for models
that mark word ends with a suffix, lower-case their input and drop white
space.  The path is an argument; every executor must see the file.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import table_path
from .batches import text_runs

WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}++|\p{N}|[^\t-\r\x20\x85\p{Z}\p{L}\p{N}]++")
END = 0xFF  # marks the end of a word; this byte never occurs in UTF-8
NEVER = np.int64(1) << 40  # later than any merge
CACHED_WORDS = 200_000  # per process, to bound its memory


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of words, and the texts of ids, under one vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        vocab, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self._read_merges(vocab, model["model"]["merges"])
        self._build_trie(vocab, suffix)
        self.cache: dict[str, bytes] = {}

    def _read_merges(self, vocab: dict, merges: list) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.merge = {(a, b): (rank, m) for rank, (a, b, m) in
                      enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        codes = left * self.size + right
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        # Per token: the merge that makes it (-1 for single bytes) and its halves.
        self.born = np.full(self.size, -1, np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.born[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        # Some entries are never the merge result of their own text.
        sound = ~self.joined(left, right, np.arange(len(made)), np.arange(len(made)))
        self.sound = np.ones(self.size, bool)
        for m, a, b, ok in zip(made.tolist(), left.tolist(), right.tolist(), sound.tolist()):
            self.sound[m] = ok and self.sound[a] and self.sound[b]

    def _build_trie(self, vocab: dict, suffix: str) -> None:
        byte = byte_characters()
        entries = {}
        for name, i in vocab.items():
            ends = name.endswith(suffix) and name != suffix
            text = bytes(byte[c] for c in (name.removesuffix(suffix) if ends else name))
            if END not in text:
                entries[text + bytes([END]) * ends] = i
        inner = {b"": 0}
        for text in entries:
            for n in range(1, len(text)):
                inner.setdefault(text[:n], len(inner))
        nodes = inner | {t: len(inner) + i for i, t in
                         enumerate(t for t in entries if t not in inner)}
        self.inner = len(inner)
        self.step = np.full((self.inner, 256), -1, np.int32)
        for text, node in nodes.items():
            if text:
                self.step[inner[text[:-1]], text[-1]] = node
        self.entry = np.full(len(nodes), -1, np.int32)
        for text, i in entries.items():
            self.entry[nodes[text]] = i
        self.first = {text: i for text, i in entries.items()
                      if len(text) == 1 or len(text) == 2 and text[1] == END}

    def joined(self, a, b, until_a=None, until_b=None) -> np.ndarray:
        """Whether merging the texts of tokens ``a`` and ``b`` together joins them.

        Walks back through the merges that made both tokens, looking at the two
        symbols that touch at the seam.  They are joined if their own merge
        comes before either is used up; of equal merges the left one is first.
        """
        x, y = np.array(a, np.int64), np.array(b, np.int64)
        until_x = np.full(len(x), NEVER) if until_a is None else np.array(until_a, np.int64)
        until_y = np.full(len(x), NEVER) if until_b is None else np.array(until_b, np.int64)
        found = np.zeros(len(x), bool)
        live = np.arange(len(x))
        while live.size:
            code = x[live] * self.size + y[live]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            rank = np.where(self.codes[at] == code, self.order[at], NEVER)
            hit = (rank < until_x[live]) & (rank <= until_y[live]) & (rank < NEVER)
            found[live[hit]] = True
            live = live[~hit]
            born_x, born_y = self.born[x[live]], self.born[y[live]]
            more = np.maximum(born_x, born_y) >= 0
            live, born_x, born_y = live[more], born_x[more], born_y[more]
            undo_x = born_x > born_y
            in_x, in_y = live[undo_x], live[~undo_x]
            until_x[in_x], until_y[in_y] = born_x[undo_x], born_y[~undo_x]
            x[in_x], y[in_y] = self.right[x[in_x]], self.left[y[in_y]]
        return found

    def _longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest entry that starts at each byte, and its length."""
        found = np.zeros(len(data), np.int32)
        length = np.ones(len(data), np.int32)
        live, node, depth = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        while live.size:
            byte = data[live + depth]
            node = self.step[node, byte]
            depth += 1
            on = node >= 0
            live, node, byte = live[on], node[on], byte[on]
            entry = self.entry[node]
            # Only an entry that holds the end mark may stop at it.
            following = data[np.minimum(live + depth, len(data) - 1)]
            fits = (entry >= 0) & ((byte == END) | (following != END))
            found[live[fits]], length[live[fits]] = entry[fits], depth
            on = (node < self.inner) & (byte != END)
            live, node = live[on], node[on]
        return found, length

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw = [w.encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8)
        stops = np.cumsum([len(r) + 1 for r in raw])
        starts = stops - [len(r) + 1 for r in raw]
        entry, length = self._longest(data)
        chosen = np.zeros(len(data), bool)
        at, until = starts, stops
        while at.size:
            chosen[at] = True
            at = at + length[at]
            on = at < until
            at, until = at[on], until[on]
        places = np.flatnonzero(chosen)
        ids = entry[places].astype("<u4")
        word = np.searchsorted(stops, places, "right")
        # Every distinct adjacent pair is tested once.
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(ids[same].astype(np.int64) * self.size + ids[same + 1],
                                return_inverse=True)
        wrong = self.joined(pairs // self.size, pairs % self.size)[back]
        failing = np.zeros(len(words), bool)
        failing[word[same[wrong]]] = True
        failing[word[~self.sound[ids]]] = True
        edges = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        packed = ids.tobytes()
        out = [packed[i:j] for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]
        for i in np.flatnonzero(failing).tolist():
            out[i] = np.array(self.merge_exactly(raw[i]), "<u4").tobytes()
        return out

    def merge_exactly(self, word: bytes) -> list[int]:
        """Token ids of one word by replaying its merges, the earliest rank first."""
        ids = [self.first[word[i:i + 1]] for i in range(len(word) - 1)]
        ids.append(self.first[word[-1:] + bytes([END])])
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (found := self.merge.get((ids[i], ids[j]))):
                queue.append((found[0], i, ids[i], ids[j], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        heapq.heapify(queue)
        while queue:
            _, i, a, b, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            fresh, queue_end = [(before[i], i), (i, after[i])], len(queue)
            for pair in fresh:
                offer(*pair)
            added = queue[queue_end:]
            del queue[queue_end:]
            for item in added:
                heapq.heappush(queue, item)
        return [i for i in ids if i >= 0]

    def pieces(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """The words of each stretch of plain text, and the special token after it."""
        at = 0
        for found in self.specials.finditer(text) if "<" in text else ():
            yield self._words(text[at:found.start()]), self.special[found[0]]
            at = found.end()
        yield self._words(text[at:] if at else text), None

    @staticmethod
    def _words(text: str) -> list[str]:
        if not text.isascii():
            # Letters are lowered one by one, so a final sigma stays a plain one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return WORD.findall(text.lower())

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text, packed as in ``encode_words``; null counts as empty."""
        split = [list(self.pieces(t or "")) for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list({w for t in split for words, _ in t for w in words} - self.cache.keys())
        self.cache.update(zip(new, self.encode_words(new)))
        get = self.cache.__getitem__
        return [b"".join(b"".join(map(get, words))
                         + (b"" if special is None else special.to_bytes(4, "little"))
                         for words, special in t) for t in split]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once per process."""
    with open(path, encoding="utf-8") as f:
        return WordEncoder(f.read())


@functools.lru_cache(maxsize=2)
def token_names(path: str) -> dict[int, str]:
    """The written form of every token id of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    return ({i: name for name, i in model["model"]["vocab"].items()}
            | {t["id"]: t["content"] for t in model["added_tokens"]})


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, without added start or end tokens.

    The ids are packed as little-endian unsigned 32-bit integers, the layout of
    training shards.  Null and empty texts give no ids (an empty value).
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(vocabulary)
        for texts in batches:
            for run in text_runs(texts):
                yield pa.array(encoder.encode(run.to_pylist()), pa.binary())

    return ids(text)


def decode_ids(packed: pa.Array, vocabulary: str) -> pa.Array:
    """The decoded texts of packed ids; see ``decode``."""
    name = token_names(vocabulary).__getitem__
    return pa.array([" ".join(map(name, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed.to_pylist()],
                    pa.string())


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``decoded``, the text they stand for.

    Both come from one Python process, where two columns would take two with a vocabulary each.
    """
    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(vocabulary)
        for texts in batches:
            for run in text_runs(texts):
                ids = pa.array(encoder.encode(run.to_pylist()), pa.binary())
                yield pa.StructArray.from_arrays([ids, decode_ids(ids, vocabulary)], names=["ids", "decoded"])

    return both(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The tokens that packed ids stand for, separated by blanks.

    Null and empty values give an empty text.
    """
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            for run in text_runs(packed):
                yield decode_ids(run, vocabulary)

    return texts(ids)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of their decoded text.

    Expects ``doc_id`` and ``text``; other columns are ignored.
    """
    coded = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return (coded.withColumn("decoded", decode(F.col("ids"), vocabulary))
            .select("doc_id",
                    (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode the table ``documents``; see ``token_digests``.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(table_path(folder, "documents")), vocabulary)
