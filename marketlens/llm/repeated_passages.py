"""Passages that repeat across documents, found by collinear chaining of shared word runs.

Seeds are runs of four words, which also edited copies share, and of twelve, which point to the
right source where short runs are common. Five and one of eight are used, chosen by
their hash. A seed is matched with one earlier document that has it, so a passage shared by many
documents costs one match a copy. The matches between two documents are chained in text order, with a cost for gaps, by
prefix maxima in a Fenwick tree. Each chain is then aligned word by word with the source's own words, which
finds where an edited copy begins and ends. A passage counts only if one single source has all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import store
from marketlens.llm.tokens import mix, shingle_hashes, token_hashes

#: With MIN_WORDS or more words and MIN_IDENTITY of them equal, so many stand in a row somewhere.
SEED_WORDS = 4
LONG_WORDS = 12
#: Of eight short and eight long runs so many are seeds.
SHORT_SHARE, LONG_SHARE = 5, 1
#: Matches of equal shift at most so many words apart make up one run.
NEAR = 16
#: A gap of one word between two runs of a chain costs so much, where a run's word earns 1.
GAP_COST = 0.04
#: A chain needs so much weight, of which a short seed has 1 and a long one 2.
LEAST_WEIGHT = 3
#: A seed at more places than these is frequent in its group of texts.
MANY = 8
#: Texts are searched for seeds in groups of about so many bytes.
GROUP_BYTES = 1 << 22
#: Seeds meet by 48 bits of their hash: so many choose the part they are shuffled to, 32 more tell them apart there.
#: The rare chance match is no passage, as words are compared later.
PART_BITS = 16
#: Source words travel in chunks of so many words.
CHUNK = 128
#: An alignment is carried on so many words beyond its outer seeds; a longer match most likely holds another seed.
REACH = 60
MIN_WORDS = 50
MIN_IDENTITY = 0.8


def _words(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return token_hashes((text or b"").lower())


def seed_places(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, length class (0 short, 1 long) and hash of each seed of some texts' words, one text after another.

    ``texts`` numbers the text of each word; a seed lies within one.
    """
    if len(words) < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), words[:0]
    short = shingle_hashes(words, SEED_WORDS)
    parts = len(short) - LONG_WORDS + SEED_WORDS
    long = mix(sum((short[at:at + parts] * np.uint64(2 * at + 3) for at in range(0, LONG_WORDS, SEED_WORDS)), np.uint64(0))) if parts > 0 else short[:0]
    found = []
    for kind, (hashes, size, share) in enumerate(((short, SEED_WORDS, SHORT_SHARE), (long, LONG_WORDS, LONG_SHARE))):
        whole = texts[:len(hashes)] == texts[size - 1:size - 1 + len(hashes)]
        places = np.flatnonzero(whole & (hashes % np.uint64(8) < share))
        found.append((places, np.full(len(places), kind), hashes[places]))
    places, kinds, hashes = (np.concatenate(part) for part in zip(*found))
    return places, kinds, _numbered(hashes, places, texts)


def _numbered(seeds: np.ndarray, places: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``seeds`` with those that soon come again told apart by their number in a row.

    Words that repeat over and over then match those of another text one after another, not all with the first.
    """
    order = np.argsort(seeds, kind="stable")
    hashes, at, owners = seeds[order], places[order], texts[places[order]]
    again = np.zeros(len(seeds), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1]) & (np.diff(at) <= LONG_WORDS)
    count = np.arange(len(seeds))
    number = (count - np.maximum.accumulate(np.where(again, 0, count))).astype(np.uint64)
    numbered = seeds.copy()
    numbered[order[again]] = mix(hashes[again] + mix(number[again]))
    return numbered


def _groups(batches):
    """The batches, cut so that one holds about GROUP_BYTES of text or a single longer one."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _narrow(values: np.ndarray) -> np.ndarray:
    """The lowest bytes of some 64-bit values, a row each, as many as the largest value needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _wide(rows: np.ndarray) -> np.ndarray:
    """The values that ``_narrow`` made ``rows`` of."""
    values = np.zeros((len(rows), 8), np.uint8)
    values[:, :rows.shape[1]] = rows
    return values.view("<u8").ravel()


def pack_seeds(meet: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the seeds, with the rest of their hashes, their documents and marks in few bytes.

    Documents are counted from ``least_id``, which keeps them short.
    """
    order = np.argsort(meet, kind="stable")
    parts = meet[order] >> np.uint64(64 - PART_BITS)
    rest = (meet[order] >> np.uint64(32 - PART_BITS)).astype("<u4").view(np.uint8).reshape(-1, 4)
    least = ids.min(initial=np.iinfo(np.int64).max)
    documents, marks = _narrow(ids[order].view(np.uint64) - least.view(np.uint64)), _narrow(marks[order])
    seeds = np.concatenate((rest, documents, marks), axis=1)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(parts)), bool), parts[1:] != parts[:-1])))
    offsets = (np.concatenate((starts, [len(parts)])) * seeds.shape[1]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(parts[starts].astype(np.int32)), pa.array(np.full(len(starts), least)),
        pa.array(np.full(len(starts), documents.shape[1], np.int32)), pa.array(np.full(len(starts), marks.shape[1], np.int32)),
        pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(seeds)])],
        ["part", "least_id", "id_bytes", "mark_bytes", "seeds"])


def unpack_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Meeting hash, document and mark of each seed in rows of ``pack_seeds``."""
    parts, least, id_bytes, mark_bytes, packed = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
    sizes = pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False)
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for layout in np.unique(16 * id_bytes + mark_bytes).tolist():
        rows = np.flatnonzero(16 * id_bytes + mark_bytes == layout)
        after_id = 4 + layout // 16
        width = after_id + layout % 16
        seeds = np.frombuffer(b"".join(packed[rows]), np.uint8).reshape(-1, width)
        counts = sizes[rows] // width
        meet = np.repeat(parts[rows].astype(np.uint64) << np.uint64(32), counts) | _wide(seeds[:, :4])
        ids = _wide(seeds[:, 4:after_id]) + np.repeat(least[rows].view(np.uint64), counts)
        found.append((meet, ids.view(np.int64), _wide(seeds[:, after_id:]).view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _seeds(batches):
    """The seeds of each group of texts, packed by part; those with an equal meeting hash are the same seed.

    That is the seed's hash. Where many texts of a group have a seed, only the first document meets the other
    groups; each of the others meets the first one under a number of its own. So no
    seed, however frequent, brings all its places to one task.
    """
    for batch in _groups(batches):
        documents = batch.column("doc_id").to_numpy()
        order = np.argsort(documents, kind="stable")
        texts = [(t or b"").lower() for t in batch.column("text").take(pa.array(order)).to_pylist()]
        words, starts, _ = token_hashes(b"\n".join(texts))
        owners = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        places, kinds, seeds = seed_places(words, owners)
        marks = 2 * (places - np.searchsorted(owners, owners[places])) + kinds
        ids = documents[order][owners[places]]
        by_seed = np.argsort(seeds, kind="stable")
        first = _first_of_each(seeds[by_seed])
        many = np.bincount(first, minlength=len(first))[first] > MANY
        first = by_seed[first]
        later = by_seed[many & (ids[by_seed] != ids[first])]
        sources = np.empty(len(seeds), np.int64)
        sources[by_seed] = first
        sources = sources[later]
        meet = seeds.copy()
        meet[later] = mix(seeds[later] ^ mix(ids[later].view(np.uint64)) + later.astype(np.uint64))
        yield pack_seeds(*(np.concatenate(pair) for pair in ((meet, meet[later]), (ids, ids[sources]), (marks, marks[sources]))))


def _first_of_each(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values the place where its equals begin."""
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))
    return np.repeat(starts, np.diff(np.concatenate((starts, [len(values)]))))


def _whole_parts(batches):
    """Packed seeds in order of their part, cut so that no part is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").to_numpy()
        if waiting and waiting[-1].column("part")[0].as_py() != parts[0]:
            yield pa.concat_batches(waiting)
            waiting = []
        last = int(np.searchsorted(parts, parts[-1]))
        if last:
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.concat_batches(waiting)


def _matches(batches):
    """Packed seeds in order of their part to matches of the later documents with the first that has the seed."""
    for batch in _whole_parts(batches):
        seeds, ids, marks = unpack_seeds(batch)
        order = np.argsort(seeds)
        equal = np.concatenate(([False], np.diff(seeds[order]) == 0, [False]))
        order = order[equal[1:] | equal[:-1]]  # most seeds are in one place only
        order = order[np.lexsort((marks[order], ids[order], seeds[order]))]
        seeds, ids, marks = seeds[order], ids[order], marks[order]
        first = _first_of_each(seeds)
        later = ids != ids[first]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[later]), pa.array(marks[later].astype(np.int32)),
            pa.array(ids[first][later]), pa.array(marks[first][later].astype(np.int32))], ["doc_id", "mark", "source_id", "source_mark"])


def runs(marks: np.ndarray, source_marks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place, source place, number of words, weight and words within seeds of each run of near matches of equal shift.

    A short seed weighs 1 and a long one 2.
    """
    places, shifts = marks >> 1, (source_marks >> 1) - (marks >> 1)
    order = np.lexsort((marks, shifts))  # at one place the long seed comes last and counts whole
    x, shifts, long = places[order], shifts[order], marks[order] & 1
    first = np.flatnonzero(np.concatenate(([True], (np.diff(x) > NEAR) | (np.diff(shifts) != 0))))
    sizes = np.where(long, LONG_WORDS, SEED_WORDS)
    ends = np.maximum.reduceat(x + sizes, first)
    steps = np.diff(x, append=0)
    steps[first[1:] - 1], steps[-1] = LONG_WORDS, LONG_WORDS  # a run's last seed counts whole
    return x[first], x[first] + shifts[first], ends - x[first], np.add.reduceat(1 + long, first), np.add.reduceat(np.minimum(sizes, steps), first)


def chain(places: np.ndarray, source_places: np.ndarray, lengths: np.ndarray | None = None) -> list[np.ndarray]:
    """Split matches into chains that rise in both texts; each is an array of match numbers.

    A match has ``lengths`` words, or those of one seed. It extends the chain end that leaves the best score after the cost of the gap. With
    matches taken in text order, that end is a prefix maximum over source places.
    """
    lengths = np.full(len(places), SEED_WORDS) if lengths is None else lengths
    order = np.lexsort((source_places, places))
    ranks = np.unique(source_places, return_inverse=True)[1] + 1
    size = int(ranks.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size
    score, before = np.zeros(len(places)), np.full(len(places), -1)
    waiting: list[tuple[int, float, int]] = []
    last = -1
    for i in order.tolist():
        x, y = int(places[i]), int(source_places[i])
        if x != last:  # matches at one place can't follow each other
            for rank, value, k in waiting:
                while rank < size:
                    if value > tree[rank][0]:
                        tree[rank] = (value, k)
                    rank += rank & -rank
            waiting, last = [], x
        best, rank = (-np.inf, -1), int(ranks[i]) - 1
        while rank > 0:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - GAP_COST * (x + y)
        score[i] = lengths[i] + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        waiting.append((int(ranks[i]), score[i] + GAP_COST * (x + y + 2 * int(lengths[i])), i))
    chains, used = [], np.zeros(len(places), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        members = []
        while i >= 0 and not used[i]:
            used[i] = True
            members.append(i)
            i = int(before[i])
        if members:
            chains.append(np.array(members[::-1]))
    return chains


def without_contained(chains: list[tuple]) -> list[tuple]:
    """``chains`` (first word, end word, words within seeds, ...) less those that add nothing.

    A chain of enough equal words makes all others within it needless, such as those of a copy with the many
    other copies of its source.
    """
    kept, covered = [], -1
    for chain in sorted(chains, key=lambda c: (c[0], -c[1], -c[2])):
        low, high, equal = chain[:3]
        if high > covered:
            kept.append(chain)
            if high - low >= MIN_WORDS and equal >= MIN_IDENTITY * (high - low):
                covered = high
    return kept


def _chains(batches):
    names = ["doc_id", "source_id", "places", "source_places", "first_chunk", "last_chunk"]
    for batch in batches:
        rows: list[tuple] = []
        lists = batch.column("matches")
        flat = lists.flatten()
        source, source_mark, mark = (flat.field(i).to_numpy() for i in range(3))
        owner = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
        order = np.lexsort((source, owner))
        pairs = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), (np.diff(source[order]) != 0) | (np.diff(owner[order]) != 0))))
        bounds = np.concatenate((pairs, [len(order)]))
        weights = np.diff(np.concatenate(([0], np.cumsum(1 + (mark[order] & 1))))[bounds])
        found: dict[int, list[tuple]] = {}
        for k in np.flatnonzero(weights >= LEAST_WEIGHT).tolist():
            part = order[bounds[k]:bounds[k + 1]]
            x, y, lengths, weight, equal = runs(mark[part], source_mark[part])
            for members in chain(x, y, lengths):
                if weight[members].sum() >= LEAST_WEIGHT:
                    high = int((x + lengths)[members].max())
                    found.setdefault(int(owner[part[0]]), []).append(
                        (int(x[members[0]]), high, int(equal[members].sum()), int(source[part[0]]), x[members], y[members], lengths[members]))
        for doc_id, chains in found.items():
            for *_, source_id, x, y, lengths in without_contained(chains):
                # A run's first and last seed stand for all.
                ends = np.stack((np.zeros(len(x), np.int64), lengths - SEED_WORDS), axis=1)
                xs, ys = ((p[:, None] + ends).ravel() for p in (x, y))
                rows.append((doc_id, source_id, xs.astype(np.int32).tobytes(), ys.astype(np.int32).tobytes(),
                             max(0, int(ys[0]) - REACH) // CHUNK, (int(ys.max()) + SEED_WORDS + REACH) // CHUNK))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _source_words(batches):
    for batch in batches:
        ids, chunks, words = [], [], []
        for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "chunks"))):
            own = _words(text)[0].astype(np.uint32)
            for c in wanted:
                if c * CHUNK < len(own):
                    ids.append(doc_id)
                    chunks.append(c)
                    words.append(own[c * CHUNK:(c + 1) * CHUNK].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(chunks, pa.int32()), pa.array(words, pa.binary())],
            ["word_id", "chunk", "words"])


def align(own: np.ndarray, source: np.ndarray, places: np.ndarray, source_places: np.ndarray) -> tuple[int, int, int]:
    """First word, end word and number of equal words of a chain's best alignment in ``own``.

    Between seeds the alignment follows the diagonal of either neighbour, changing over where
    that gives most equal words; beyond the outer seeds it goes on while matches make up for edits.
    """
    def equal(low: int, high: int, shift: int) -> np.ndarray:
        hits = np.zeros(max(0, high - low), bool)
        start, end = max(low, -shift), min(high, len(source) - shift)
        if start < end:
            hits[start - low:end - low] = own[start:end] == source[start + shift:end + shift]
        return hits

    def reach(hits: np.ndarray) -> tuple[int, int]:
        gains = np.concatenate(([0], np.cumsum(np.where(hits, 1, -2))))
        best = len(hits) - int(gains[::-1].argmax())  # the longest of equal ones
        return best, int(hits[:best].sum())

    shifts = source_places - places
    first, last = int(places[0]), int(places[-1]) + SEED_WORDS
    if (shifts == shifts[0]).all():  # most chains: one diagonal, compared at once
        low = max(0, first - REACH)
        hits = equal(low, min(len(own), last + REACH), int(shifts[0]))
        left, left_same = reach(hits[:first - low][::-1])
        right, right_same = reach(hits[last - low:])
        return first - left, last + right, int(hits[first - low:last - low].sum()) + left_same + right_same
    cuts = np.flatnonzero(np.diff(shifts)) + 1
    same, at = 0, int(places[0])
    for a, b in zip([0, *cuts], [*cuts, len(places)]):
        start, end, shift = int(places[a]), int(places[b - 1]) + SEED_WORDS, int(shifts[a])
        if start > at:
            before = np.concatenate(([0], np.cumsum(equal(at, start, int(shifts[a - 1])))))
            after = np.concatenate(([0], np.cumsum(equal(at, start, shift))))
            same += int((before + after[-1] - after).max())
        same += int(equal(max(at, start), end, shift).sum()) if end > at else 0
        at = max(at, end)

    left, left_same = reach(equal(max(0, first - REACH), first, int(shifts[0]))[::-1])
    right, right_same = reach(equal(at, min(len(own), at + REACH), int(shifts[-1])))
    return first - left, at + right, same + left_same + right_same


def equal_stretches(own: np.ndarray, source: np.ndarray, places: np.ndarray, source_places: np.ndarray) -> list[tuple[int, int, int]]:
    """The alignments of a chain's parts that are long enough and have enough equal words.

    A chain with too few is cut where most words differ between two of its runs, since a chance
    match or a second passage further on must not hide a passage.
    """
    found, waiting = [], [(0, len(places))]
    while waiting:
        a, b = waiting.pop()
        low, high, same = align(own, source, places[a:b], source_places[a:b])
        if same >= MIN_IDENTITY * (high - low):
            if high - low >= MIN_WORDS:
                found.append((low, high, same))
        elif b - a > 2:  # seeds come in pairs, the first and last of a run
            gaps = places[a + 2:b:2] - places[a + 1:b - 1:2]
            cut = a + 2 + 2 * int(gaps.argmax())
            waiting += [(a, cut), (cut, b)]
    return found


def _passages(text: bytes | None, evidence: list[dict] | None) -> list[dict]:
    """The repeated passages of one text in order, each with a source that has all of it."""
    if not evidence:
        return []
    words, starts, ends = _words(text)
    own = words.astype(np.uint32)
    chains: dict[tuple, list[dict]] = {}
    for part in evidence:
        chains.setdefault((part["source_id"], part["chain"]), []).append(part)
    spans = []
    for (source_id, _), parts in chains.items():
        parts.sort(key=lambda p: p["chunk"])
        head = next(p for p in parts if p["places"] is not None)
        source = np.frombuffer(b"".join({p["chunk"]: p["words"] for p in parts}.values()), np.uint32)
        places, source_places = (np.frombuffer(head[k], np.int32) for k in ("places", "source_places"))
        spans += [(low, high, same, source_id) for low, high, same in
                  equal_stretches(own, source, places, source_places - parts[0]["chunk"] * CHUNK)]
    return [{"first_word": low, "end_word": high, "source_id": source_id, "same_words": same,
             "first_byte": int(starts[low]), "end_byte": int(ends[high - 1])} for low, high, same, source_id in fewest_spans(spans)]


def fewest_spans(spans: list[tuple]) -> list[tuple]:
    """The fewest of ``spans`` (first word, end word, ...) that cover the words of all, in order."""
    chosen: list[tuple] = []
    waiting, covered = sorted(spans, reverse=True), 0
    while waiting:
        start, nearest = max(covered, waiting[-1][0]), []
        while waiting and waiting[-1][0] <= start:
            nearest.append(waiting.pop())
        furthest = max(nearest, key=lambda span: (span[1], span[2]))
        if furthest[1] > covered:
            chosen.append(furthest)
            covered = furthest[1]
    return chosen


def _passages_column(text: Column, evidence: Column) -> Column:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in (
        "first_word", "end_word", "source_id", "same_words", "first_byte", "end_byte")]))

    @F.arrow_udf("array<struct<first_word:long,end_word:long,source_id:long,same_words:long,first_byte:long,end_byte:long>>")
    def passages(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_passages(t, e) for t, e in zip(texts.to_pylist(), found.to_pylist())], kind)

    return passages(text.cast("binary"), evidence)


def _cut_column(text: Column, evidence: Column) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept = []
        for text, evidence in zip(texts.to_pylist(), found.to_pylist()):
            at, parts = 0, []
            for p in _passages(text, evidence):  # they may overlap
                parts.append(text[at:max(at, p["first_byte"])])
                at = p["end_byte"]
            kept.append(None if text is None else b"".join([*parts, text[at:]]).decode("utf-8", "replace"))
        return pa.array(kept, pa.string())

    return cut(text.cast("binary"), evidence)


def _texts(documents: DataFrame) -> DataFrame:
    """Ids and texts in one form, so that Spark shuffles them once for both joins that read them."""
    return documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))


def _evidence(documents: DataFrame) -> DataFrame:
    """``evidence_id, evidence``: each document's chains with the source words around them."""
    texts = _texts(documents)
    matches = (texts.mapInArrow(_seeds, "part int, least_id long, id_bytes int, mark_bytes int, seeds binary")
               .repartition("part").sortWithinPartitions("part")
               .mapInArrow(_matches, "doc_id long, mark int, source_id long, source_mark int")
               .groupBy("doc_id").agg(F.collect_list(F.struct("source_id", "source_mark", "mark")).alias("matches")))
    chains = store(matches.mapInArrow(
        _chains, "doc_id long, source_id long, places binary, source_places binary, first_chunk int, last_chunk int"), "chains", free_shuffles=True)
    parts = chains.withColumn("chunk", F.explode(F.sequence("first_chunk", "last_chunk")))
    wanted = parts.groupBy("source_id").agg(F.collect_set("chunk").alias("chunks"))
    words = (texts.join(wanted, F.col("doc_id") == F.col("source_id")).select("doc_id", "text", "chunks")
             .mapInArrow(_source_words, "word_id long, chunk int, words binary"))
    head = F.col("chunk") == F.col("first_chunk")
    return (parts.join(words.withColumnRenamed("chunk", "word_chunk"),
                       (F.col("source_id") == F.col("word_id")) & (F.col("chunk") == F.col("word_chunk")))
            .groupBy(F.col("doc_id").alias("evidence_id")).agg(F.collect_list(F.struct(
                "source_id", F.xxhash64("places", "source_places").alias("chain"), "chunk", "words",
                F.when(head, F.col("places")).alias("places"), F.when(head, F.col("source_places")).alias("source_places"),
            )).alias("evidence")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row for each passage of 50 words or more of ``documents`` (doc_id, text) that an earlier document has.

    ``doc_id, first_word, end_word, source_id, same_words, first_byte, end_byte``: the place of
    the passage in words and UTF-8 bytes, an earlier document that has all of it, and how many words
    are equal. Passages of different sources may overlap. A passage's first holder, by doc_id, has no row for it.
    Null and empty texts have no passages; rows without a doc_id take no part; repeated rows of one
    document are no copies of each other, and each has rows for its passages.
    """
    found = _texts(documents).join(_evidence(documents), F.col("doc_id") == F.col("evidence_id"))
    return found.select("doc_id", F.inline(_passages_column(F.col("text"), F.col("evidence"))))


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated passage cut from ``text``, but for its first holder's.

    All rows and columns stay; ``n_chars``, if there is one, counts what is left.
    """
    evidence = _evidence(documents)
    joined = documents.join(evidence, documents["doc_id"] == evidence["evidence_id"], "left")
    text = F.when(evidence["evidence"].isNull(), documents["text"]).otherwise(_cut_column(documents["text"], evidence["evidence"]))
    result = joined.withColumn("text", text).select(*documents.columns)
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else result


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the stored documents that an earlier document has."""
    return repeated_passages(read(spark, folder, "documents"))
