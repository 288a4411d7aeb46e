"""Remove passages that already stand in an earlier document, to the byte.

Documents are packed into blocks of a few megabytes. Every window of bytes
chooses an anchor, the least hash inside it, so equal windows choose equal
anchors. Anchors that occur in one document only can't repeat and drop out.
The stretches around the others go to shards by their anchor, each once per
block, and a shard sorts their suffixes to find equal windows. One bit per
window goes back to the blocks, which then cut the covered bytes.

Nothing is compared pair by pair: a passage that millions of documents share
reaches its shard once per block. A short phrase that stands in ever new text
would fill one shard with different stretches, so the windows around a common
anchor are dealt out one by one, by all of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, staged
from quarry.llm.suffix_order import WINDOW, earlier_elsewhere

PACK_BYTES = 3 << 20
SHARD_BYTES = 8 << 20
GRAM = 16
BLOCK = 1 << 19
COMMON = 4096  # different stretches from which an anchor's windows go to shards of their own
_FIRST, _SECOND, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_NO_ID = np.iinfo(np.int64).max
_PLACES = (*range(0, WINDOW - 8, 8), WINDOW - 8)  # 8 bytes at each of these cover a window
# A listed anchor is the start of its hash, then notes: the power of two of its different stretches, and if several documents have it.
_HASH_BITS, _NOTE_BITS = 43, 5
_REST, _NOTES = np.uint64(64 - _HASH_BITS), np.uint64(_NOTE_BITS)


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""


def _compress_rising(numbers: np.ndarray) -> bytes:
    """64-bit numbers that mostly rise: their differences are small, so most of the upper bytes are alike."""
    steps = np.diff(numbers.view(np.uint64), prepend=np.uint64(0))
    return _compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _expand_rising(data: bytes) -> np.ndarray:
    steps = np.frombuffer(_expand(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack``, ``size``, ``body`` (compressed texts), ``ids`` and ``lengths``: many documents to a row."""
    schema = pa.schema([("pack", pa.int64()), ("size", pa.int64()), ("body", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row():
            body = b"".join(texts)
            return pa.RecordBatch.from_pylist([{
                "pack": number, "size": len(body), "body": pa.compress(body, "zstd", asbytes=True),
                "ids": ids, "lengths": [len(t) for t in texts]}], schema=schema)

        for batch in batches:
            for part in slices(batch, 1):
                found = [(t or "").encode("utf-8", "surrogatepass") for t in part.column(1).to_pylist()]
                if texts and size + sum(map(len, found)) > PACK_BYTES:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
                ids += part.column(0).to_pylist()
                texts += found
                size += sum(map(len, found))
        if texts:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "pack long, size long, body binary, ids array<long>, lengths array<long>")


def _window_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    code = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
        for place in _PLACES:
            code = (code ^ words[starts + place]) * _MIX
            code ^= code >> np.uint64(32)
    return code


class Pack:
    """The texts of a row as one array, with the stretches of windows that share an anchor."""

    def __init__(self, size: int, body: bytes, ids: list, lengths: list):
        self.text = np.frombuffer(pa.decompress(body, size, "zstd", asbytes=True) if size else b"", np.uint8)
        self.ids = np.array([_NO_ID if i is None else i for i in ids], np.int64)
        self.ends = np.cumsum(np.array(lengths, np.int64))
        self.first, self.last, self.anchor = self._stretches()
        self.owner = self.ids[np.searchsorted(self.ends, self.first, "right")]

    def _stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last window start of each stretch, and its anchor's hash."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        across = np.zeros(len(self.text), bool)  # windows that would leave their document
        for end in self.ends.tolist():
            across[max(end - WINDOW + 1, 0):end] = True
        for start in range(0, len(self.text) - WINDOW + 1, BLOCK):
            part = self.text[start:start + BLOCK + WINDOW - 1]
            words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,)).astype(np.uint64)
            hashes = words[:-8] * _FIRST + (words[8:] ^ (words[8:] >> np.uint64(31))) * _SECOND
            hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
            hashes ^= hashes >> np.uint64(29)
            # The hash decides, then the place: of equal hashes the rightmost is least.
            low = np.uint64((1 << 21) - 1)
            keyed = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
            span, width = WINDOW - GRAM + 1, 1
            n = len(keyed) - span + 1
            while width * 2 <= span:
                keyed = np.minimum(keyed[:-width], keyed[width:])
                width *= 2
            least = np.minimum(keyed[:n], keyed[span - width:span - width + n])
            outside = across[start:start + n]
            edge = np.flatnonzero((least[1:] != least[:-1]) | (outside[1:] != outside[:-1])) + 1
            first, last = np.concatenate(([0], edge)), np.concatenate((edge, [n])) - 1
            inside = ~outside[first]
            first, last = first[inside], last[inside]
            at = (low - (least[first] & low)).astype(np.int64)
            # The least hashes are small numbers; multiplied, they spread evenly again.
            found.append((first + start, last + start, hashes[at] * _FIRST))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def anchors(self) -> np.ndarray:
        """Distinct anchors in order, with notes in the lowest bits."""
        anchor, content = self.anchor >> _REST, self._contents()
        order = np.lexsort((content, anchor))
        anchor, content, owner = anchor[order], content[order], self.owner[order]
        fresh = np.concatenate(([True], anchor[1:] != anchor[:-1]))[:len(anchor)]
        starts = np.flatnonzero(fresh)
        if not len(starts):
            return anchor
        unlike = np.add.reduceat(fresh | np.concatenate(([True], content[1:] != content[:-1])), starts, dtype=np.int64)
        power = np.minimum(np.frexp(unlike.astype(np.float64))[1] - 1, 15).astype(np.uint64)
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        return anchor[starts] << _NOTES | power << np.uint64(1) | several.astype(np.uint64)

    def keep_repeated(self, anchors: np.ndarray, marks: np.ndarray) -> None:
        """Drop the stretches whose anchor isn't marked as repeated, and cut those of common anchors into windows."""
        repeated, common = marks[:, np.searchsorted(anchors >> _NOTES, self.anchor >> _REST)]
        whole, cut = np.flatnonzero(repeated & ~common), np.flatnonzero(repeated & common)
        sizes = self.last[cut] - self.first[cut] + 1
        single = np.repeat(self.first[cut] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.anchor = np.concatenate((self.anchor[whole], _window_hashes(self.text, single)))
        self.owner = np.concatenate((self.owner[whole], np.repeat(self.owner[cut], sizes)))
        self.first, self.last = (np.concatenate((x[whole], single)) for x in (self.first, self.last))

    def _contents(self) -> np.ndarray:
        """A hash of each stretch's text, which its first and last windows cover."""
        return _window_hashes(self.text, self.first) * _FIRST ^ _window_hashes(self.text, self.last)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Of equal stretches the first of the smallest owner, and for every stretch which of these it equals."""
        content = self._contents()
        order = np.lexsort((self.owner, content))
        fresh = np.concatenate(([True], content[order][1:] != content[order][:-1]))[:len(order)]
        chosen = np.empty(len(order), np.int64)
        chosen[order] = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        # Equal hashes are no proof.
        equal = self.last - self.first == (self.last - self.first)[chosen]
        if len(order):
            words = np.ndarray((len(self.text) - 7,), "<u8", self.text, 0, (1,))
            for place in _PLACES:
                for window in (self.first, self.last):
                    equal &= words[window + place] == words[window[chosen] + place]
        return np.unique(np.where(equal, chosen, np.arange(len(order))), return_inverse=True)


def _ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Cuts of sorted anchors into ``parts`` equal ranges of all hashes."""
    bounds = [(i << _HASH_BITS) // parts << _NOTE_BITS for i in range(parts)]
    return np.searchsorted(hashes, np.array(bounds, np.uint64)).tolist() + [len(hashes)]


def _rows(packs: pa.RecordBatch) -> Iterator[dict]:
    for i in range(packs.num_rows):
        yield packs.slice(i, 1).to_pylist()[0]


def _pack(row: dict) -> Pack:
    return Pack(row["size"], row["body"], row["ids"], row["lengths"])


def _list_anchors(packs: DataFrame, parts: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in _rows(batch):
                anchors = _pack(row).anchors()
                cuts = _ranges(anchors, parts)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(parts), pa.int32()), "pack": pa.array([row["pack"]] * parts, pa.int64()),
                    "data": pa.array([_compress_rising(anchors[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    return packs.mapInArrow(run, "part int, pack long, data binary")


def _mark_repeated(listed: pa.Table, common: int) -> pa.Table:
    """For each block's anchors, whether another document has them too and whether they are common, as packed bits."""
    parts = [_expand_rising(data) for data in listed.column("data").to_pylist()]
    every = np.concatenate(parts)
    _, place, blocks = np.unique(every >> _NOTES, return_inverse=True, return_counts=True)
    # A block sends equal stretches once, so one kind of stretch in each block is no burden.
    stretches = np.bincount(place, np.exp2(every % np.uint64(1 << _NOTE_BITS) >> np.uint64(1)) - 1)
    shared = np.bincount(place, every & np.uint64(1)) > 0
    marks = np.stack(((blocks > 1) | shared, stretches >= common))[:, place]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.table({"part": listed.column("part"), "pack": listed.column("pack"),
                     "data": pa.array([np.packbits(m).tobytes() for m in np.split(marks, cuts, axis=1)], pa.binary())})


def _marks(anchors: np.ndarray, found: list[dict], parts: int) -> np.ndarray:
    """Two rows of marks for a block's anchors: repeated, and common."""
    cuts, marks = _ranges(anchors, parts), np.zeros((2, len(anchors)), bool)
    for piece in found or []:
        a, b = cuts[piece["part"]], cuts[piece["part"] + 1]
        marks[:, a:b] = np.unpackbits(np.frombuffer(piece["data"], np.uint8), count=2 * (b - a)).reshape(2, b - a)
    return marks


def _repeated_anchors(packs: DataFrame, parts: int, common: int) -> DataFrame:
    """``pack`` and ``marks``: the marks of its anchors, by part."""
    return (_list_anchors(packs, parts).groupBy("part")
            .applyInArrow(lambda listed: _mark_repeated(listed, common), "part int, pack long, data binary")
            .groupBy("pack").agg(F.collect_list(F.struct("part", "data")).alias("marks")))


def _shard_of(anchor: np.ndarray, parts: int) -> np.ndarray:
    return ((anchor >> np.uint64(1)) % np.uint64(parts)).astype(np.int64)


def _send_stretches(packs: DataFrame, parts: int) -> DataFrame:
    """Repeated stretches by shard: owners, lengths and texts, with the marks that led to them."""
    def run(batches):
        for batch in batches:
            for row in _rows(batch):
                pack = _pack(row)
                anchors = pack.anchors()
                pack.keep_repeated(anchors, _marks(anchors, row["marks"], parts))
                sent, _ = pack.distinct()
                shard = _shard_of(pack.anchor[sent], parts)
                for part in np.unique(shard).tolist():
                    own = sent[shard == part]
                    body = b"".join([pack.text[a:b + WINDOW].tobytes() for a, b in zip(pack.first[own], pack.last[own], strict=True)])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "pack": pa.array([row["pack"]], pa.int64()),
                        "owners": pa.array([_compress_rising(pack.owner[own])], pa.binary()),
                        "anchors": pa.array([(pack.anchor[own] >> np.uint64(32)).astype(np.uint32).tobytes()], pa.binary()),
                        "windows": pa.array([(pack.last[own] - pack.first[own] + 1).astype(np.uint8).tobytes()], pa.binary()),
                        "data": pa.array([_compress(body)], pa.binary())})

    return packs.mapInArrow(run, "part int, pack long, owners binary, anchors binary, windows binary, data binary")


def _find_earlier(stretches: pa.Table) -> pa.Table:
    """For each stretch a 64-bit number: bit i tells if its window i stands in an earlier document.

    Of equal stretches the one with the smallest owner stands for all. Only
    where an anchor has different stretches around it do suffixes decide.
    """
    def joined(name, read):
        return np.concatenate([read(x) for x in stretches.column(name).to_pylist()])

    owner = joined("owners", _expand_rising).view(np.int64)
    anchor = joined("anchors", lambda x: np.frombuffer(x, np.uint32))
    windows = [np.frombuffer(x, np.uint8) for x in stretches.column("windows").to_pylist()]
    cuts, windows = np.cumsum([len(w) for w in windows])[:-1], np.concatenate(windows)
    body = b"".join(_expand(x) for x in stretches.column("data").to_pylist())
    ends = np.cumsum(windows.astype(np.int64) + WINDOW - 1).tolist()
    known: dict[bytes, int] = {}
    content = np.array([known.setdefault(body[a:b], len(known)) for a, b in zip([0, *ends[:-1]], ends, strict=True)], np.int64)
    order = np.lexsort((owner, content))
    first = order[np.concatenate(([True], content[order][1:] != content[order][:-1]))]
    least, marks = owner[first], anchor[first]
    _, place, times = np.unique(marks, return_inverse=True, return_counts=True)
    unlike = np.flatnonzero(times[place] > 1)
    found = np.zeros(len(first), np.uint64)
    if len(unlike):
        texts = list(known)
        unlike = unlike[_share_windows([texts[i] for i in unlike.tolist()])]
    if len(unlike):
        found[unlike] = _earlier_windows([texts[i] for i in unlike.tolist()], least[unlike])
    bits = np.where(owner > least[content], ~np.uint64(0), found[content])
    return pa.table({"part": stretches.column("part"), "pack": stretches.column("pack"),
                     "data": pa.array([f.tobytes() for f in np.split(bits, cuts)], pa.binary())})


def _share_windows(texts: list[bytes]) -> np.ndarray:
    """Whether a text may have a window in common with another; by hashes, so texts without one needn't be sorted."""
    windows = np.array([len(t) - WINDOW + 1 for t in texts], np.int64)
    ends = np.cumsum(windows)
    starts = np.arange(ends[-1]) + np.repeat(np.arange(len(texts)) * (WINDOW - 1), windows)
    hashes = _window_hashes(np.frombuffer(b"".join(texts), np.uint8), starts)
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.logical_or.reduceat(times[place] > 1, ends - windows)


def _earlier_windows(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """Bit i of a text's number tells if its window i also starts in a text of a smaller owner."""
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths + 1) - lengths  # a 0 stands before each text
    text = np.frombuffer(b"\xff" + b"\xff".join(texts) + b"\xff" * (WINDOW + 10), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    _, ranks = np.unique(owners, return_inverse=True)
    owner = np.zeros(len(text), np.int32)
    owner[1:int(lengths.sum()) + len(texts) + 1] = np.repeat(ranks, lengths + 1)
    earlier = earlier_elsewhere(text, owner)
    found = np.zeros(len(texts), np.uint64)
    for i in range(WINDOW - GRAM + 1):
        own = np.flatnonzero(lengths >= WINDOW + i)
        found[own] |= earlier[begins[own] + i].astype(np.uint64) << np.uint64(i)
    return found


def _cut(packs: DataFrame, parts: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in _rows(batch):
                pack = _pack(row)
                anchors = pack.anchors()
                pack.keep_repeated(anchors, _marks(anchors, row["marks"], parts))
                sent, equal = pack.distinct()
                shard, found = _shard_of(pack.anchor[sent], parts), np.zeros(len(sent), np.uint64)
                for piece in row["found"] or []:
                    found[shard == piece["part"]] = np.frombuffer(piece["data"], np.uint64)
                # What equals a stretch of a smaller owner in this block is all repeated.
                bits = np.where(pack.owner > pack.owner[sent][equal], ~np.uint64(0), found[equal])
                steps = np.zeros(len(pack.text) + 1, np.int32)
                for i in range(WINDOW - GRAM + 1):
                    at = pack.first + i
                    at = at[(at <= pack.last) & ((bits >> np.uint64(i)) & np.uint64(1)).astype(bool)]
                    steps[at] += 1
                    steps[at + WINDOW] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                yield _kept(pack, row["ids"], gone)

    return packs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def _kept(pack: Pack, ids: list, gone: np.ndarray) -> pa.RecordBatch:
    rows, start = [], 0
    for doc_id, end in zip(ids, pack.ends.tolist(), strict=True):
        own = gone[start:end]
        kept = pack.text[start:end][~own].tobytes()
        rows.append({"doc_id": doc_id, "n_bytes": end - start, "n_removed": end - start - len(kept),
                     "n_spans": int(own[:1].sum()) + int(np.count_nonzero(own[1:] & ~own[:-1])),
                     "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
        start = end
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
        ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept", pa.binary()), ("kept_sha256", pa.string())]))


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Cut every byte that lies in a 50-byte string which also starts in a document with a smaller ``doc_id``.

    Strings are judged on the input, and matches never reach over a document's
    end. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept`` (the remaining bytes) and their SHA-256. A null text is
    empty. Rows that share an id don't cut one another, and a null id counts as
    the largest. An empty table gives an empty result. The windows around an
    anchor with about ``common`` stretches or more are dealt out one by one.
    """
    packs = staged(pack_documents(docs), "repeats-packs")
    parts = (packs.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    marks = staged(_repeated_anchors(packs, parts, common), "repeats-marks")
    found = (_send_stretches(packs.join(marks, "pack", "left"), parts).groupBy("part")
             .applyInArrow(_find_earlier, "part int, pack long, data binary")
             .groupBy("pack").agg(F.collect_list(F.struct("part", "data")).alias("found")))
    found = staged(found, "repeats-found")
    return _cut(packs.join(marks, "pack", "left").join(found, "pack", "left"), parts)
