"""Byte-pair encoding and decoding of whole texts with forced boundaries.

Two neighbouring bytes that occur together in no token of the vocabulary can
never be merged, so a text may be cut between them.  The fragments are mostly
words; each distinct one is encoded on its own, once while it stays in a worker's
cache, and the ids are put together in text order.  The result is the same as encoding the
whole text.

Cuts that could change how the text is first split into words are not made:
after white space, next to an apostrophe that may begin a contraction, and
inside a character or a special token.

Defined results: a null or empty text has no ids and decodes to an empty text;
special tokens written out in a text become their ids.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsframe.llm.tables import map_batches, scan_texts, shared, without
from newsframe.llm.textarrays import Texts

# How byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Fragments that a worker remembers; the cache starts anew when it is full.
CACHE_FRAGMENTS = 400_000
# Larger slices repeat more of their fragments.
SLICE_BYTES = 2 << 20


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 byte values."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Encoder(dict):
    """Vocabulary and merges of a byte-level BPE file; maps fragments to the bytes of their 32-bit ids."""

    def __init__(self, model: dict, specials: dict[str, int]):
        super().__init__()
        values = byte_characters()
        spelled = {t: bytes(values[c] for c in t) for t in model["vocab"]}
        self.tokens = [b""] * (1 + max([*model["vocab"].values(), *specials.values()]))
        for token, i in model["vocab"].items():
            self.tokens[i] = spelled[token]
        for token, i in specials.items():
            self.tokens[i] = token.encode()
        self.specials = {t.encode(): np.int32(i).tobytes() for t, i in specials.items()}
        ids = {b: i for i, b in enumerate(self.tokens) if b}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocab = model["vocab"]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.cuttable = self._cuttable(spelled.values())
        self.pattern = regex.compile(WORDS)
        self.update(self.specials)

    @staticmethod
    def _cuttable(tokens) -> np.ndarray:
        """For each pair of byte values whether a text may be cut between them."""
        free = np.ones((256, 256), bool)
        for token in tokens:
            codes = np.frombuffer(token, np.uint8)
            free[codes[:-1], codes[1:]] = False
        free[[*range(9, 14), *range(28, 33)]] = False
        free[:, 0x80:0xC0] = False
        free[ord("'")] = False
        alnum = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
        free[~alnum, ord("'")] = False
        return free.reshape(-1)

    def words(self, fragment: bytes) -> list[bytes]:
        """The parts of a fragment that are merged separately."""
        if fragment[fragment[:1] == b" " :].isalpha():
            return [fragment]
        return [w.encode() for w in self.pattern.findall(fragment.decode("utf-8", "replace"))]

    def learn(self, fragments: list[bytes]) -> None:
        """Encode fragments together and keep their ids.

        Every round merges, in each word, the first pair of the lowest rank.
        """
        words = [self.words(f) for f in fragments]
        flat = list(chain.from_iterable(words))
        ids = self.byte_ids[np.frombuffer(b"".join(flat), np.uint8)]
        word = np.repeat(np.arange(len(flat)), [len(w) for w in flat])
        done = []
        while len(ids):
            place = np.minimum(np.searchsorted(self.pairs, pairs := ids[:-1] << 32 | ids[1:]), len(self.pairs) - 1)
            rank = np.where((self.pairs[place] == pairs) & (word[:-1] == word[1:]), self.ranks[place], len(self.merged))
            rank = np.append(rank, len(self.merged))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(ids)))
            open_word = np.repeat(least < len(self.merged), sizes)
            done.append((word[~open_word], ids[~open_word]))
            at = np.flatnonzero(open_word & (rank == np.repeat(least, sizes)))
            at = at[np.append(True, word[at][1:] != word[at][:-1])] if len(at) else at
            ids[at] = self.merged[rank[at]]
            open_word[at + 1] = False
            ids, word = ids[open_word], word[open_word]
        owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        made = np.concatenate([i for _, i in done])[order].astype(np.int32).tobytes() if done else b""
        ends = (4 * np.searchsorted(owner[order], np.cumsum([0, *map(len, words)]))).tolist()
        if len(self) + len(fragments) > CACHE_FRAGMENTS:
            self.clear()
            self.update(self.specials)
        self.update(zip(fragments, [made[a:b] for a, b in zip(ends, ends[1:])]))

    def cuts(self, texts: Texts) -> np.ndarray:
        """Positions at which fragments begin, and the end of the last one."""
        data = texts.data
        free = np.zeros(len(data) + 1, bool)
        free[1:-1] = self.cuttable[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]]
        # The last byte of a longer character does not tell whether it is white space.
        wide = np.flatnonzero((data[:-1] & 0xC0) == 0x80)
        unclear = np.isin(data[np.maximum(wide - 1, 0)], [0xC2, 0x80, 0x81, 0x9A])
        free[wide[unclear] + 1] = False
        free[texts.offsets] = True
        raw = data.tobytes()
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                end = at + len(special)
                inside = np.searchsorted(texts.offsets, [at, end - 1], side="right")
                if inside[0] == inside[1]:
                    free[at + 1 : end] = False
                    free[[at, end]] = True
                    at = raw.find(special, end)
                else:
                    at = raw.find(special, at + 1)
        return np.flatnonzero(free)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and their offsets by text."""
        cuts = self.cuts(texts)
        if len(cuts) < 2:
            return np.zeros(0, np.int32), np.zeros(texts.count + 1, np.int64)
        hashes = texts.span_hashes(cuts[:-1])
        order = np.argsort(hashes)
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        raw, one = texts.data.tobytes(), order[new]
        distinct = [raw[a:b] for a, b in zip(cuts[one].tolist(), cuts[one + 1].tolist())]
        found = list(map(self.get, distinct))
        if missing := [k for k, ids in enumerate(found) if ids is None]:
            known = {k: ids for k, ids in enumerate(found) if ids is not None}
            self.learn([distinct[k] for k in missing])
            found = [known[k] if k in known else self[f] for k, f in enumerate(distinct)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.int32)
        before = np.concatenate([[0], np.cumsum(sizes[kind])])
        shift = (np.cumsum(sizes) - sizes)[kind] - before[:-1]
        ids = flat[np.repeat(shift, sizes[kind]) + np.arange(before[-1])]
        return ids, before[np.searchsorted(cuts, texts.offsets)]


def read_tokenizer(path: str) -> tuple[dict, dict[str, int]]:
    """Model and special tokens of a byte-level BPE file in JSON, as :class:`Encoder` takes them."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = {k: spec["model"][k] for k in ("vocab", "merges")}
    return model, {t["content"]: t["id"] for t in spec["added_tokens"]}


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``ids``, each text's token ids, from a byte-level BPE file in JSON."""
    get = shared(docs.sparkSession, Encoder, *read_tokenizer(tokenizer_path))

    def compute():
        encoder = get()

        def each(texts: Texts) -> list:
            ids, offsets = encoder.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]

        return each

    return scan_texts(docs, compute, "ids array<int>", text_col, keep_text, SLICE_BYTES)


def spell(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Texts that lists of ids spell, given every token's bytes."""
    data = tokens.take(ids.flatten())
    if not len(data):
        return pa.array([""] * len(ids), pa.string())
    ends = np.frombuffer(data.buffers()[1], np.int64)[: len(data) + 1]
    offsets = ends[ids.value_lengths().fill_null(0).to_numpy().cumsum()]
    raw = data.buffers()[2].to_pybytes()
    return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip([0, *offsets], offsets)], pa.string())


def token_bytes(tokenizer_path: str) -> list[bytes]:
    return Encoder(*read_tokenizer(tokenizer_path)).tokens


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell; bytes that are no UTF-8 become U+FFFD.

    Null ids spell an empty text.
    """
    get = shared(encoded.sparkSession, lambda t: pa.array(t, pa.large_binary()), token_bytes(tokenizer_path))
    source = without(encoded, ["decoded"])
    names, at = [*source.columns, "decoded"], source.columns.index(ids_col)

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, spell(get(), part.column(at))], names=names)

    return map_batches(source, run, StructType([*source.schema, StructField("decoded", StringType())]))


def token_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Encode and decode every text: token count and SHA-256 of the ids and of the decoded text.

    Both happen in one pass, so a task needs one Python worker.
    """
    get = shared(docs.sparkSession, Encoder, *read_tokenizer(tokenizer_path))

    def compute():
        encoder = get()
        tokens = pa.array(encoder.tokens, pa.large_binary())

        def each(texts: Texts) -> list:
            ids, offsets = encoder.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            return [lists, spell(tokens, lists)]

        return each

    coded = scan_texts(docs.select(id_col, "text"), compute, "ids array<int>, decoded string", keep_text=False,
                       slice_bytes=SLICE_BYTES)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        id_col, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
