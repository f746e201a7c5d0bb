"""Removing passages that repeat anywhere in a corpus, by suffix sorting.

A byte goes when some string of ``length`` bytes that covers it also starts
earlier in the corpus.

1. Every window of ``length`` bytes gets a key: the least hash among the short
   grams inside it.  Equal windows have equal keys, and neighbouring windows
   mostly share theirs: they travel together as one fragment.  Grams that are
   very common rank last, so a line found in many documents is no key.
2. Blocks of documents send their keys to buckets, which answer with those that
   occur twice.  Only fragments with such a key go on, so text that occurs once
   is never sent around.  Equal fragments of a block collapse first.
3. A bucket sorts the suffixes of its fragments in two stages: only suffixes
   smaller than their successor are sorted directly; scanning the buckets of
   first bytes in order then places all others.  Neighbours with a common
   prefix of ``length`` bytes are equal windows, of which the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.piece_cache import mixed

BLOCK_BYTES = 2 << 20        # text of the documents handled together
BUCKET_BYTES = 16 << 20      # text whose fragments go to one bucket
SORT_BYTES = 4 << 20         # fragments sorted at once
MOST_WINDOWS = 4096          # windows of one fragment
HASHED_AT_ONCE = 1 << 15     # grams; their hashes stay in the processor's cache
COMMON_SLOTS = 1 << 22
COMMON_SHARE = 1 / 250_000   # part of all grams that makes one common
LEAST_COMMON = 8             # occurrences in one task below which no gram is common
LAST_ID = (1 << 63) - 1      # stands for a null id
_WORD = 8
_DEALT = {"bucket": "long", "known": "boolean", "n": "long", "fragments": "binary", "data": "binary"}


def gram_size(length: int) -> int:
    """The largest power of two up to a third of ``length``."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each byte on; ``size`` is a power of two."""
    out = np.empty(max(0, len(codes) - size + 1), np.uint64)
    for at in range(0, len(out), HASHED_AT_ONCE):
        h, width = codes[at:at + HASHED_AT_ONCE + size - 1].astype(np.uint64) + np.uint64(1), 1
        while width < size:
            h = h[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (h[width:] + np.uint64(0xD6E8FEB86659FD93))
            h ^= h >> np.uint64(32)
            width *= 2
        out[at:at + HASHED_AT_ONCE] = mixed(h) >> np.uint64(1)
    return out


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COMMON_SLOTS - 1)).astype(np.int64)


def window_keys(grams: np.ndarray, width: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or what else ``pick`` takes) of ``width`` successive hashes, from each place on."""
    out = np.empty(max(0, len(grams) - width + 1), grams.dtype)
    for at in range(0, len(out), HASHED_AT_ONCE):
        best, done = grams[at:at + HASHED_AT_ONCE + width - 1], 1
        while done * 2 <= width:
            best = pick(best[:-done], best[done:])
            done *= 2
        rest = width - done
        out[at:at + HASHED_AT_ONCE] = pick(best[:-rest], best[rest:]) if rest else best
    return out


def key_twice(grams: np.ndarray, keys: np.ndarray, width: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a key gram stands twice among the grams from each start to its end.

    Only then can a fragment hold the same window twice.
    """
    edge = np.zeros(width - 1, keys.dtype)
    places = np.flatnonzero(window_keys(np.concatenate([edge, keys, edge]), width, np.maximum) == grams)
    again = np.flatnonzero(grams[places[1:]] == grams[places[:-1]])
    first, second = places[again], np.append(places[again + 1], len(grams))
    return second[np.searchsorted(first, starts)] < ends


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, in the order of their first
    ``depth`` bytes or more."""
    n = len(codes)
    words = np.zeros(n + depth + 2 * _WORD, np.uint64)
    words[:n] = codes
    for width in (1, 2, 4):
        words[:-width] = words[:-width] << np.uint64(8 * width) | words[width:]
    ends = np.flatnonzero(np.append(codes[:-1] != codes[1:], True))
    rises = np.append(codes[ends[:-1] + 1] > codes[ends[:-1]], False)
    direct = np.flatnonzero(np.repeat(rises, np.diff(ends, prepend=-1)))

    # stage one: sort the suffixes that are smaller than their successor, eight bytes at a time
    direct = direct[np.argsort(words[direct])]
    tied = np.arange(len(direct))
    first = words[direct]
    group = np.cumsum(np.append(True, first[1:] != first[:-1])[:len(direct)])
    for at in range(_WORD, depth, _WORD):
        same = group[1:] == group[:-1]
        keep = np.append(False, same) | np.append(same, False) if len(group) else np.zeros(0, bool)
        tied, group = tied[keep], group[keep]
        if not len(tied):
            break
        word = words[direct[tied] + at]
        order = np.lexsort((word, group))
        direct[tied] = direct[tied][order]
        word, group = word[order], group[order]
        group = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])))

    # stage two: a suffix larger than its successor follows from it; buckets of first bytes in rising order
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed[codes[-1]].append(np.array([n - 1]))
    bounds = np.searchsorted(codes[direct], np.arange(257))
    out = []
    for byte in range(256):
        level = np.concatenate(placed[byte]) if placed[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[codes[level] == byte]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[codes[before] > byte]
        heads = codes[before]
        before = before[np.argsort(heads, kind="stable")]
        cuts = np.cumsum(np.bincount(heads, minlength=256))
        for larger in np.unique(heads).tolist():
            placed[larger].append(before[cuts[larger - 1]:cuts[larger]])
    return np.concatenate(out)


def repeated_windows(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose window of ``length`` bytes also begins at a smaller one."""
    wanted = np.zeros(len(codes), bool)
    wanted[starts] = True
    order = suffix_order(codes, length)
    order = order[wanted[order]]
    same = np.arange(1, len(order))
    for at in range(0, length, _WORD):
        for k in range(at, min(at + _WORD, length)):
            same = same[codes[order[same] + k] == codes[order[same - 1] + k]]
    first = np.ones(len(order), bool)
    first[same] = False
    heads = np.flatnonzero(first)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(heads, append=len(order))) if len(order) else order
    return np.sort(order[order != earliest])


class Fragments:
    """Runs of windows with one key, as columns of numbers in corpus order."""

    NAMES = {"keys": np.uint32, "ids": np.int64, "marks": np.int64, "starts": np.int64, "sizes": np.int64, "twice": np.bool_}

    def __init__(self, **columns: np.ndarray):
        self.columns = columns

    def __getattr__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def take(self, which: np.ndarray) -> Fragments:
        return Fragments(**{k: v[which] for k, v in self.columns.items()})

    def packed(self) -> bytes:
        """All columns, ids as steps; bytes of equal weight stand together, which packs well."""
        steps = {**self.columns, "ids": np.diff(self.ids, prepend=np.int64(0))}
        return _pack(b"".join(np.ascontiguousarray(steps[k].astype(t).view(np.uint8).reshape(-1, t().itemsize).T).tobytes()
                              for k, t in self.NAMES.items()))

    @classmethod
    def unpacked(cls, n: int, data: bytes) -> Fragments:
        raw = np.frombuffer(pa.decompress(data, n * sum(t().itemsize for t in cls.NAMES.values()), "zstd"), np.uint8)
        found, at = {}, 0
        for name, t in cls.NAMES.items():
            size = t().itemsize
            found[name] = np.ascontiguousarray(raw[at:at + n * size].reshape(size, n).T).view(t)[:, 0]
            at += n * size
        return cls(**{**found, "ids": np.cumsum(found["ids"])})


def _pack(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, ``sizes`` many."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Block:
    """Some documents (id, mark, text), in order, and their fragments."""

    def __init__(self, docs: pd.DataFrame, length: int, common: np.ndarray):
        docs = docs[docs.text.str.len() >= length].drop_duplicates(["id", "mark"]).sort_values(["id", "mark"])
        self.codes = np.frombuffer(b"".join(docs.text), np.uint8)
        self.gram = gram_size(length)
        self.at, self.found = np.zeros(0, np.int64), None
        if not len(docs):
            return
        sizes = docs.text.str.len().to_numpy(np.int64)
        ends = np.cumsum(sizes)
        self.grams = gram_hashes(self.codes, self.gram)
        self.grams |= common[slots(self.grams)].astype(np.uint64) << np.uint64(63)
        keys = window_keys(self.grams, length - self.gram + 1)
        new = np.append(True, keys[1:] != keys[:-1])
        new[(ends - sizes)[1:]] = True
        new[ends[:-1] - length + 1] = True   # from here on, windows reach into the next document
        runs = np.flatnonzero(new)
        long_ = np.flatnonzero(np.diff(runs, append=len(keys)) > MOST_WINDOWS)
        for start, stop in zip(runs[long_], np.append(runs, len(keys))[long_ + 1]):
            new[start:stop:MOST_WINDOWS] = True
        runs = np.flatnonzero(new)
        owner = np.searchsorted(ends, runs, side="right")
        whole = runs + length <= ends[owner]
        windows = np.diff(runs, append=len(keys))[whole]
        self.at, owner = runs[whole], owner[whole]
        self.found = Fragments(keys=keys[self.at], ids=docs.id.to_numpy(np.int64)[owner], marks=docs.mark.to_numpy(np.int64)[owner],
                               starts=self.at - (ends - sizes)[owner],
                               sizes=windows + length - 1,
                               twice=key_twice(self.grams, keys, length - self.gram + 1, self.at, self.at + windows + length - self.gram))

    def contents(self, which: np.ndarray) -> np.ndarray:
        """A hash of the bytes of some fragments."""
        at, sizes = self.at[which], self.found.sizes[which]
        out = sizes.astype(np.uint64)
        todo, done = np.arange(len(at)), 0
        while len(todo):
            out[todo] = mixed(out[todo] + self.grams[at[todo] + np.minimum(done, sizes[todo] - self.gram)])
            done += self.gram
            todo = todo[sizes[todo] > done]
        return out


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(buckets)).astype(np.int64)


def _by_bucket(bucket: np.ndarray) -> list[np.ndarray]:
    """Places of each bucket's entries, in order."""
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []


def _tell_keys(length: int, buckets: int, common):
    """The keys of a block for each bucket, twice where the block has them twice."""
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs, length, common.value)
        keys, counts = np.unique(block.found.keys if block.found else np.zeros(0, np.uint64), return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        bucket = _bucket_of(keys, buckets)
        rows = [(int(bucket[part[0]]), docs.block.iloc[0], keys[part].tobytes()) for part in _by_bucket(bucket)]
        return pd.DataFrame(rows, columns=["bucket", "block", "keys"])
    return run


def _answer_keys(bucket: pd.DataFrame) -> pd.DataFrame:
    """Of the keys that each block sent, those that occur twice or more."""
    sent = np.frombuffer(b"".join(bucket["keys"]), np.uint64)
    order = np.argsort(sent)
    same = np.diff(sent[order]) == 0
    again = np.zeros(len(sent), bool)
    again[order] = np.append(same, False) | np.append(False, same)
    ends = np.cumsum(bucket["keys"].str.len().to_numpy() // sent.itemsize)
    found = [sent[a:b][again[a:b]].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return pd.DataFrame({"block": bucket.block, "keys": found})


def _deal(length: int, buckets: int, common):
    """A block's fragments with repeated keys, packed for each bucket."""
    def run(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, rows = Block(docs, length, common.value), []
        if block.found:
            keys = np.frombuffer(b"".join(answers["keys"]), np.uint64)
            open_ = np.flatnonzero(np.isin(block.found.keys, keys) | block.found.twice)
            found, at = block.found.take(open_), block.at[open_]
            _, first = np.unique(mixed(block.contents(open_) ^ found.keys), return_index=True)
            again = np.ones(len(at), bool)
            again[first] = False
            bucket = _bucket_of(found.keys, buckets)
            if again.any():
                rows.append((int(bucket[0]), True, int(again.sum()), found.take(again).packed(), b""))
            first.sort()
            for part in _by_bucket(bucket[first]):
                part = first[part]
                data = block.codes[_spread(at[part], found.sizes[part])].tobytes()
                rows.append((int(bucket[part[0]]), False, len(part), found.take(part).packed(), _pack(data)))
        return pd.DataFrame(rows, columns=list(_DEALT))
    return run


def _ranges(found: Fragments, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": found.ids, "mark": found.marks, "start": starts, "end": ends})


def _settle(length: int):
    """Removed ranges of the fragments of one bucket."""
    read = lambda row: Fragments.unpacked(row.n, row.fragments)

    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in bucket[bucket.known].itertuples():
            whole = read(row)
            out.append(_ranges(whole, whole.starts, whole.starts + whole.sizes))
        rows = [(read(row), row.data) for row in bucket[~bucket.known].itertuples()]
        keys, counts = np.unique(np.concatenate([f.keys for f, _ in rows] or [np.zeros(0, np.uint32)]), return_counts=True)
        keys = keys[counts > 1]
        parts, texts = [], []
        for f, data in rows:
            hit = np.flatnonzero(np.isin(f.keys, keys) | f.twice)
            if len(hit):
                data = pa.decompress(data, int(f.sizes.sum()), "zstd", asbytes=True)
                ends = np.cumsum(f.sizes)
                texts += [data[a:b] for a, b in zip((ends - f.sizes)[hit].tolist(), ends[hit].tolist())]
                parts.append(f.take(hit))
        if parts:
            out += _compare(Fragments(**{n: np.concatenate([p.columns[n] for p in parts]) for n in Fragments.NAMES}), texts, length)
        return pd.concat(out) if out else pd.DataFrame([], columns=["id", "mark", "start", "end"], dtype="int64")
    return run


def _compare(all_: Fragments, texts: list[bytes], length: int) -> Iterator[pd.DataFrame]:
    order = np.lexsort((all_.starts, all_.marks, all_.ids))
    first: dict[bytes, int] = {}
    again = np.zeros(len(order), bool)
    last = None
    for i in order.tolist():
        same_place = last is not None and all(all_.columns[n][i] == all_.columns[n][last] for n in ("ids", "marks", "starts"))
        again[i] = first.setdefault(texts[i], i) != i and not same_place
        last = i
    repeats = all_.take(again)
    yield _ranges(repeats, repeats.starts, repeats.starts + repeats.sizes)
    keep = np.array([i for i in order.tolist() if first[texts[i]] == i])
    keys = all_.keys[keep]
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    open_ = (counts[group] > 1) | all_.twice[keep]
    keep, group = keep[open_], group[open_]
    load = np.cumsum(np.bincount(group, all_.sizes[keep] + 1)) if len(keep) else np.zeros(0)
    part = (load / SORT_BYTES).astype(int)[group] if len(keep) else group
    for p in np.unique(part).tolist():
        mine = keep[part == p]
        found = all_.take(mine)
        text = np.frombuffer(b"".join([texts[i] + b"\xff" for i in mine.tolist()]), np.uint8) + np.uint8(1)
        begins = np.cumsum(found.sizes + 1) - found.sizes - 1
        hits = repeated_windows(text, _spread(begins, found.sizes - length + 1), length)
        owner = np.searchsorted(begins, hits, side="right") - 1
        cut = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        starts = (hits - begins[owner] + found.starts[owner])
        stops = starts[np.append(cut[1:], len(hits)) - 1] + length if len(hits) else starts
        yield _ranges(found.take(owner[cut]), starts[cut], stops)


def common_grams(texts: DataFrame, total: int, length: int) -> np.ndarray:
    """Table of hash slots that hold over ``COMMON_SHARE`` of all grams.

    Every text is counted.  The table only decides which gram of a window
    becomes its key.  At most 1 / COMMON_SHARE slots reach the driver.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COMMON_SLOTS, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
            for at in range(0, len(codes), 4 * BLOCK_BYTES):
                grams = gram_hashes(codes[at:at + 4 * BLOCK_BYTES], gram_size(length))
                found += np.bincount(slots(grams), minlength=COMMON_SLOTS)
        some = np.flatnonzero(found > max(LEAST_COMMON, found.sum() * COMMON_SHARE / 4))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(COMMON_SLOTS, bool)
    out[[r.slot for r in counted.where(F.col("n") > total * COMMON_SHARE).collect()]] = True
    return out


def remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` less the ranges, which can overlap, and the number of gaps."""
    out, at, gaps = [], 0, 0
    reach = -1
    for start, end in sorted(ranges):
        if start > reach:
            gaps += 1
            out.append(text[at:start])
        reach = max(reach, end)
        at = reach
    return b"".join([*out, text[at:]]), gaps


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text less every byte in a string of ``length`` bytes that
    also starts earlier: in a document of smaller id, or before in the same one.

    Returns one row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``
    (gaps left) and ``kept`` (the remaining bytes, which can end inside a
    character).  Ids are integers; a null id comes last.  Rows with the same id
    and text are one document and get the same result; rows with the same id
    and other texts go in the order of a hash.  A null text counts as empty,
    and texts shorter than ``length`` stay as they are.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                       text.alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shared_ids = not rows.groupBy("id").count().where("count > 1").isEmpty()
    buckets = total // BUCKET_BYTES + 1
    common = spark.sparkContext.broadcast(common_grams(rows, total, length))
    block = F.pmod(F.xxhash64("id", "mark"), F.lit(total // BLOCK_BYTES + 1)).alias("block")
    # all three steps below read the documents from the same shuffle
    blocks = rows.withColumn("mark", F.xxhash64("text") if shared_ids else F.lit(0).cast("long")).select("*", block)

    answers = (blocks.groupBy("block").applyInPandas(_tell_keys(length, buckets, common), "bucket long, block long, keys binary")
               .groupBy("bucket").applyInPandas(_answer_keys, "block long, keys binary"))
    removed = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
               .applyInPandas(_deal(length, buckets, common), ", ".join(f"{k} {t}" for k, t in _DEALT.items()))
               .groupBy("bucket").applyInPandas(_settle(length), "id long, mark long, start long, end long")
               .select("*", block))

    def cut(docs: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        ranges = {key: list(zip(r.start, r.end)) for key, r in removed.groupby(["id", "mark"])}
        done = [remove_ranges(t, ranges.get(key, [])) for t, key in zip(docs.text, zip(docs.id, docs.mark))]
        out = pd.DataFrame({id_col: docs.id.astype("Int64").mask(docs.given.isna()), "n_bytes": docs.text.str.len(), "kept": [kept for kept, _ in done],
                            "n_spans": [gaps for _, gaps in done]})
        return out.assign(n_removed=out.n_bytes - out.kept.str.len())

    given = docs.schema[id_col].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(removed.groupBy("block"))
            .applyInPandas(cut, f"`{id_col}` {given}, n_bytes long, n_removed long, n_spans long, kept binary"))
