"""Token ids of documents in binary shards, found by key in constant time.

A store is a folder with ``shard-*.bin``, raw little-endian 16-bit ids (32-bit for larger
vocabularies) of documents in ascending ``doc_id`` order, and ``index-*.npz``: minimal perfect
hash tables that map a document's key to its shard, place and length. Each slot also keeps
a fingerprint of its key, so that keys that are not in the store are told apart.
"""

from __future__ import annotations

import io
import json
import os
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwatch.llm.common import saved, table
from loanwatch.llm.terms import mix
from loanwatch.session import checkpoint_root, ship_package_code

END_ID = 2
#: Distinct pieces of text after which a worker forgets those not used again; about 0.3 GB for each task at once.
REMEMBERED = 600_000
_UNSURE = re.compile(r"\s (?:\s|\Z)")
_KEYS_PER_INDEX = 1 << 20
#: How byte-level tokenizers cut texts before they merge bytes: contractions, letters, digits, other marks, white space.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class is the same in every version of Unicode in use.
_PLAIN = re.compile("[\0-\u017F]*")


def _byte_letters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Ids of whole texts. A space between other characters always starts a new piece for a byte-level
    tokenizer, so that pieces are encoded once and remembered; other texts are encoded whole."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep all cores busy
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        #: Ids that begin with a space, which byte-level vocabularies write as this letter.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        #: The same vocabulary for words that are cut and written in its letters already, one a line.
        self.by_line = Tokenizer.from_str(tokenizer_json)
        self.by_line.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.letters = {b: c for b, c in _byte_letters().items() if b != 10}
        cuts = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        self.cuts_words = cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True) and not cuts.get("add_prefix_space")
        self.remembered = REMEMBERED
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.type).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of single words. Those after a space are encoded as one text, and cut where an id begins with a space."""
        spaced = [w for w in words if w[0] == " " and "\n" not in w]
        others = list(words.difference(spaced))
        found = dict(zip(others, self._encode(others)))
        if spaced:
            text = "\n".join(spaced).encode().decode("latin-1").translate(self.letters)
            ids = np.array(self.by_line.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)
            data, starts = ids.tobytes(), (np.flatnonzero(self.begins[ids]) * ids.itemsize).tolist()
            found.update(zip(spaced, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
        return found

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, each with the space before it."""
        again = pieces & self.before.keys()
        self.known.update((p, self.before[p]) for p in again)
        new = pieces - again
        plain = [p for p in new if self.cuts_words and _PLAIN.fullmatch(p)]
        cut = [[" " + p] if p.isalpha() else _WORDS.findall(" " + p) for p in plain]
        ids = self._words({w for ws in cut for w in ws})
        self.known.update((p, b"".join([ids[w] for w in ws])) for p, ws in zip(plain, cut))
        rest = list(new.difference(plain))
        self.known.update(zip(rest, self._encode([" " + p for p in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        unsure = [bool(_UNSURE.search(t)) or any(s in t for s in self.special) for t in texts]
        alone = iter(self._encode([t for t, u in zip(texts, unsure) if u]))
        cut = iter(self._by_pieces([t for t, u in zip(texts, unsure) if not u]))
        return [next(alone) if u else next(cut) for u in unsure]

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        """Look up each distinct piece once and lay their ids out in the order of the texts."""
        pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded, bounds = pieces.values.dictionary_encode(), pieces.offsets.to_numpy()
        distinct, place = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        if len(self.known) > self.remembered:
            self.known, self.before = {}, self.known
        new = set(distinct).difference(self.known)
        if new:
            self._learn(new)
        place[bounds[:-1]] = len(distinct) + np.arange(len(texts))  # no space before the first piece of a text
        ids = [*map(self.known.__getitem__, distinct), *self._encode([t.partition(" ")[0] for t in texts])]
        held, size = np.frombuffer(b"".join(ids), self.type), np.fromiter(map(len, ids), np.int64, len(ids)) // self.type.itemsize
        n = size[place]
        ends = np.r_[0, np.cumsum(n)]
        order = np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[place] - ends[:-1], n)
        data, cuts = held[order].tobytes(), (ends[bounds] * self.type.itemsize).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def encoder_of(tokenizer_json: str, remembered: int = REMEMBERED) -> Encoder:
    """This worker's encoder, which later tasks use again with all it remembers.

    It is kept among the interpreter's modules, since the code of a task is loaded anew each time.
    """
    name = f"encoder-{zlib.crc32(tokenizer_json.encode()):08x}"
    if name not in sys.modules:
        sys.modules[name] = Encoder(tokenizer_json)
    sys.modules[name].remembered = remembered
    return sys.modules[name]


def _runs(texts: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters; null is empty."""
    run, total = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        total += len(run[-1])
        if total >= size:
            yield run
            run, total = [], 0
    if run:
        yield run


def _save(root: str, name: str, parts: Iterator[bytes]) -> None:
    """Write a file under a name of its own and then give it its final one, so that retried tasks leave whole files."""
    store, path = fs.FileSystem.from_uri(root)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        for part in parts:
            out.write(part)
    store.move(temporary, f"{path}/{name}")


def _keys(rows: pd.DataFrame) -> np.ndarray:
    """A 64-bit key of each document id and copy number; first copies never share one."""
    with np.errstate(over="ignore"):
        return mix(rows["doc_id"].to_numpy(np.int64).view(np.uint64)
                   + rows["copy"].to_numpy(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _slot(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A table ``g`` by which ``slots`` gives each of the distinct ``keys`` a slot of its own, without gaps."""
    n = len(keys)
    g, free = np.zeros(n, np.int64), np.ones(n, bool)
    bucket = _slot(keys, np.zeros(n), n)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    sizes = np.diff(np.r_[starts, n])
    for b in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
        mine, seed = keys[order[starts[b]:starts[b] + sizes[b]]], 0
        while True:
            tried = _slot(np.tile(mine, 16), np.repeat(np.arange(seed + 1, seed + 17), len(mine)), n).reshape(16, -1)
            good = [i for i, s in enumerate(tried) if free[s].all() and len({*s.tolist()}) == len(s)]
            if good:
                free[tried[good[0]]] = False
                g[bucket[order[starts[b]]]] = seed + 1 + good[0]
                break
            seed += 16
    alone = starts[sizes == 1]
    g[bucket[order[alone]]] = -np.flatnonzero(free)[:len(alone)] - 1  # the slot itself
    return g


def slots(keys: np.ndarray, g: np.ndarray) -> np.ndarray:
    seed = g[_slot(keys, np.zeros(len(keys)), len(g))]
    return np.where(seed < 0, -seed - 1, _slot(keys, np.maximum(seed, 0), len(g)))


def write_store(docs: DataFrame, root: str, tokenizer_json: str, end_id: int = END_ID, remembered: int = REMEMBERED) -> DataFrame:
    """Write the store of ``docs`` below ``root`` and return its keys: ``doc_id``, ``copy``, ``part``, and ``shard`` starts.

    Null texts count as empty and hold the end id alone. Rows with the same ``doc_id`` stand together
    and get copy numbers 0, 1, ...; rows without one are told by -1. An empty table gives an empty store.
    """
    ship_package_code()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, rows = encoder_of(tokenizer_json, remembered), TaskContext.get().partitionId(), []
        end = np.array([end_id], encoder.type).tobytes()

        def payload() -> Iterator[bytes]:
            at, last, copy = 0, None, 0
            for b in batches:
                encoded = (ids + end for run in _runs(b.column("text"), 14 * remembered) for ids in encoder.encode(run))
                for doc, data in zip(b.column("doc_id").to_pylist(), encoded):
                    copy, last = (copy + 1 if doc == last else 0), doc
                    n = len(data) // encoder.type.itemsize
                    rows.append((doc, copy, shard, at, n))
                    at += n
                    yield data

        _save(root, f"shard-{shard:06d}.bin", payload())
        names = ["doc_id", "copy", "shard", "place", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)

    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    placed = saved(ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "doc_id long, copy long, shard long, place long, n_tokens long"))
    parts = max(1, -(-placed.count() // _KEYS_PER_INDEX))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)))

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        keys = _keys(rows)
        g = perfect_hash(keys)
        order = np.argsort(slots(keys, g))
        held, out = rows.iloc[order], io.BytesIO()
        np.savez(out, g=g, fingerprint=(keys[order] >> np.uint64(32)).astype(np.uint32), **{
            c: held[c].to_numpy(np.int64) for c in ("shard", "place", "n_tokens")})
        _save(root, f"index-{rows['part'].iloc[0]:06d}.npz", iter([out.getvalue()]))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "keys": [len(rows)]})

    saved(placed.groupBy("part").applyInPandas(index, "part long, keys long"))
    return placed.select("doc_id", "copy", "part")


def read_store(keys: DataFrame, root: str, width: int = 2) -> DataFrame:
    """Look up ``doc_id``, ``copy``, ``part`` in the index and read their ids' place, number and checksum.

    Returns ``doc_id``, ``shard``, ``place``, ``n_tokens``, ``ids_crc32``. Keys that the store does not hold are left out.
    """
    ship_package_code()

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        store, path = fs.FileSystem.from_uri(root)
        with store.open_input_file(f"{path}/index-{rows['part'].iloc[0]:06d}.npz") as f:
            index = np.load(io.BytesIO(f.read()))
        key = _keys(rows)
        slot = slots(key, index["g"])
        found = rows[["doc_id"]].assign(**{c: index[c][slot] for c in ("shard", "place", "n_tokens")})
        return found[index["fingerprint"][slot] == (key >> np.uint64(32)).astype(np.uint32)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(root)
        for rows in batches:
            checks = []
            for shard, own in rows.groupby("shard", sort=False):
                with store.open_input_file(f"{path}/shard-{shard:06d}.bin") as f:
                    for place, n in zip(own["place"], own["n_tokens"]):
                        f.seek(place * width)
                        ids = np.frombuffer(f.read(n * width), f"<u{width}").astype("<u4")
                        checks.append(zlib.crc32(ids.tobytes()))
            yield rows.assign(ids_crc32=np.array(checks, np.int64))

    places = keys.groupBy("part").applyInPandas(find, "doc_id long, shard long, place long, n_tokens long")
    return places.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").mapInPandas(
        read, "doc_id long, shard long, place long, n_tokens long, ids_crc32 long")


def stored(docs: DataFrame, tokenizer_path: str, root: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """Write a store of ``docs`` and describe each document from what is read back.

    ``root`` is the store's folder, a new one below the shared checkpoint folder unless given. Returns ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` with the end id, ``ids_crc32`` and ``shard``.
    Fewer ``remembered`` pieces take less memory and more time; the ids are the same.
    """
    root = root or f"{checkpoint_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    with open(tokenizer_path, encoding="utf-8") as f:
        keys = write_store(docs, root, f.read(), remembered=remembered)
    rows = saved(read_store(keys, root))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(shards, "shard").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "shard")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the ``documents`` table, written and read back."""
    return stored(table(spark, root, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
