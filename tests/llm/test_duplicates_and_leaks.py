"""Near duplicates, repeated passages and benchmark leaks against plain brute force."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa

from corpus import SCHEMA, frame, words
from marketlens.llm.decontamination import contaminated_passages, drop_contaminated
from marketlens.llm.near_duplicates import MINWISE, _leaves, keep_one_of_each_group, near_duplicate_groups
from marketlens.llm.repeated_passages import (
    _whole_parts, chain, cut_repeated_passages, fewest_spans, pack_seeds, repeated_passages, runs, unpack_seeds,
)
from marketlens.llm.tables import connected_components


def _edited(text: str, seed: int, edits: int) -> str:
    pick, parts = random.Random(seed), text.split()
    for _ in range(edits):
        parts[pick.randrange(len(parts))] = f"edit{pick.randrange(10**6)}"
    return " ".join(parts)


def _expected_groups(texts: dict) -> dict:
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 120)
    texts = {i: _edited(base, i, i % 9) for i in range(40)}
    texts |= {50: None, 51: "", 52: " \n\t", 53: "one two", 54: "ONE  two", 55: "one two three", 56: words(2, 5000), 57: words(2, 5000) + " end"}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == _expected_groups(texts)


def test_pairs_at_the_least_similarity_meet_in_a_leaf():
    random = np.random.default_rng(2)
    one = random.integers(0, 2**63, (20_000, MINWISE), dtype=np.uint64)
    other = np.where(random.random(one.shape) < 0.75, one, random.integers(0, 2**63, one.shape, dtype=np.uint64))
    assert (_leaves(one) == _leaves(other)).any(axis=1).mean() > 0.9998


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, {1: "a b c d e f", 2: "A b c d e f", 3: "other words", None: "a b c d e f"})
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert [r.doc_id for r in keep_one_of_each_group(docs.union(docs).where("doc_id is not null")).orderBy("doc_id").collect()] == [1, 3]
    assert keep_one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_repeated_passages_are_cut_but_for_the_first(spark):
    passage = words(3, 70)
    texts = {1: f"{words(4, 40)} {passage} {words(5, 30)}", 2: f"{words(6, 25)} {passage} {words(7, 60)}",
             3: f"{words(8, 30)} {_edited(passage, 1, 2)} {words(9, 20)}", 4: words(10, 200), 5: None, 6: "", 7: passage}
    docs = frame(spark, texts)
    cut = {r.doc_id: r for r in cut_repeated_passages(docs).collect()}
    assert cut[1].text == texts[1] and cut[4].text == texts[4] and cut[5].text is None and cut[6].text == ""
    assert cut[2].text.split() == f"{words(6, 25)} {words(7, 60)}".split()
    assert cut[2].n_chars == len(cut[2].text) and cut[7].text == ""
    assert len(cut[3].text.split()) < 60 and cut[3].text.startswith(words(8, 30))
    found = {(r.doc_id, r.source_id, r.end_word - r.first_word) for r in repeated_passages(docs).where("doc_id in (2, 7)").collect()}
    assert found == {(2, 1, 70), (7, 1, 70)}


def test_edited_passages_are_found_at_every_accepted_rate(spark):
    texts, edited = {}, {}
    for k, (length, every) in enumerate((n, e) for n in (50, 55, 60, 70, 80) for e in (5, 6, 8, 10) for _ in range(5)):
        passage = words(1000 + k, length)
        copy = " ".join(f"new{k}x{i}" if i % every == every // 2 else w for i, w in enumerate(passage.split()))
        texts[k] = f"{words(2000 + k, 40)} {passage} {words(3000 + k, 40)}"
        texts[500 + k] = f"{words(4000 + k, 40)} {copy} {words(5000 + k, 40)}"
        edited[500 + k] = (k, length, every)
    found = {r.doc_id: r for r in repeated_passages(frame(spark, texts)).collect()}
    missed = [v for d, v in edited.items() if d not in found or found[d].source_id != v[0]]
    assert missed == []


def _frequent(seed: int, count: int) -> list[str]:
    """Text of few different words, so that short runs recur everywhere."""
    pick = random.Random(seed)
    return pick.choices("the of and to in is it for on as".split(), [9, 6, 5, 5, 4, 3, 2, 2, 1, 1], k=count)


def _longest_alignment(a: list[str], b: list[str]) -> int:
    """Words of ``a`` in its longest stretch that ``b`` has with four of five words equal, on one diagonal."""
    best = 0
    for shift in range(-len(a) + 1, len(b)):
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        sums = np.concatenate(([0], np.cumsum([5 * (a[i] == b[i + shift]) - 4 for i in range(low, high)])))
        for length in range(high - low, best, -1):
            if (sums[length:] >= sums[:len(sums) - length]).any():
                best = length
                break
    return best


def test_no_passage_is_made_up_of_several_sources(spark):
    texts = {i: _frequent(i, 150) for i in range(60)}
    pieces = [texts[i][40:44] for i in range(25)]  # each from another document
    texts[90] = _frequent(90, 40) + [w for p in pieces for w in p] + _frequent(91, 40)
    for i, source in ((95, 50), (96, 55)):
        texts[i] = _frequent(i, 40) + texts[source][30:100] + _frequent(i + 10, 40)
    found = repeated_passages(frame(spark, {i: " ".join(t) for i, t in texts.items()})).collect()
    for r in found:
        assert _longest_alignment(texts[r.doc_id][r.first_word:r.end_word], texts[r.source_id]) >= 50, r
    copies = {(r.doc_id, r.source_id) for r in found if r.end_word - r.first_word >= 70}
    assert copies >= {(95, 50), (96, 55)} and 90 not in {r.doc_id for r in found}


def test_odd_documents_have_no_passages(spark):
    row = (1, words(60, 90), "en", "s", 1, "x", "y")
    assert repeated_passages(spark.createDataFrame([row, row, (None, *row[1:])], SCHEMA)).count() == 0  # a repeated row is one document
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    long = words(61, 120_000)
    found = repeated_passages(frame(spark, {1: long, 2: "x " * 5000, 3: long + " end"})).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.end_word) for r in found} == {(3, 1, 0, 120_000)}


def _shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}


def test_seeds_leave_the_disk_once_chains_are_stored(spark):
    passage = words(70, 80)
    docs = frame(spark, {i: f"{words(71 + i, 50)} {passage}" for i in range(4)})
    before = _shuffle_files(spark)
    found = repeated_passages(docs)
    assert _shuffle_files(spark) <= before
    assert {(r.doc_id, r.source_id) for r in found.collect()} == {(1, 0), (2, 0), (3, 0)}


def test_packed_seeds_are_small_and_come_back_whole():
    random = np.random.default_rng(3)
    batches, seeds = [], []
    for low, high, most in ((10**12, 10**12 + 2000, 3000), (-2**63, 2**63 - 1, 2**31 - 1), (7, 8, 1)):
        meet, ids, marks = random.integers(0, 2**64 - 1, 300_000, np.uint64), random.integers(low, high, 300_000), random.integers(0, most, 300_000)
        batches.append(pack_seeds(meet, ids, marks))
        seeds += zip((meet >> np.uint64(16)).tolist(), ids.tolist(), marks.tolist())
    assert sum(len(b) for b in batches[0].column("seeds").to_pylist()) == 8 * 300_000
    rows = pa.Table.from_batches(batches).sort_by("part").to_batches(max_chunksize=1000)
    parts = [set(b.column("part").to_pylist()) for b in _whole_parts(iter(rows))]
    assert sum(map(len, parts)) == len(set().union(*parts)) == 2**16
    back = [zip(*(c.tolist() for c in unpack_seeds(b))) for b in _whole_parts(iter(rows))]
    assert sorted(seed for part in back for seed in part) == sorted(seeds)
    assert pack_seeds(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)).num_rows == 0


def test_runs_do_not_depend_on_the_order_of_matches():
    marks, sources = np.array([20, 21, 36]), np.array([120, 121, 136])  # a short and a long seed at one place
    results = [[part.tolist() for part in runs(marks[order], sources[order])] for order in ([0, 1, 2], [1, 0, 2], [2, 1, 0])]
    assert results[0] == results[1] == results[2]


def test_fewest_spans_cover_all_words():
    pick = random.Random(7)
    for _ in range(200):
        spans = [(a, a + pick.randint(1, 12), 1) for a in pick.choices(range(40), k=pick.randint(0, 9))]
        chosen = fewest_spans(spans)
        assert {w for a, b, _ in chosen for w in range(a, b)} == {w for a, b, _ in spans for w in range(a, b)}
        assert all(a[1] <= c[0] for a, c in zip(chosen, chosen[2:]))


def test_chain_takes_rising_matches():
    places, sources = np.array([0, 10, 20, 30, 12]), np.array([100, 110, 120, 130, 5])
    assert [c.tolist() for c in chain(places, sources)] == [[0, 1, 2, 3], [4]]


def test_benchmark_items_are_found_in_edited_copies(spark):
    item = words(20, 40)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "x"), (4, words(21, 12))], "item_id long, text string")
    docs = frame(spark, {1: f"{words(22, 50)} {item.upper()} {words(23, 50)}", 2: _edited(item, 5, 5), 3: words(24, 300),
                         4: None, 5: "", 6: " ".join(item.split()[:8]) + " " + words(25, 90)})
    got = {(r.doc_id, r.item_id): r.score for r in contaminated_passages(docs, benchmark).collect()}
    assert set(got) == {(1, 1), (2, 1)} and got[1, 1] == 1.0 and got[2, 1] < 1
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert contaminated_passages(docs, benchmark.limit(0)).count() == 0


def test_items_of_a_large_family_and_short_items_are_found(spark):
    start, end = words(30, 15), words(31, 15)
    family = [(i, f"{start} {i} {end}") for i in range(100, 130)]
    short = [(1, "Zero"), (2, "rising tide"), (3, "over the moon"), (4, "under the moon")]
    docs = frame(spark, {1: f"{words(32, 60)} {start} 999 {end} {words(33, 60)}",
                         2: f"{words(34, 30)} zero {words(35, 30)} rising tide {words(36, 9)} over the moon {words(37, 9)}", 3: "rising tide"})
    found = contaminated_passages(docs, spark.createDataFrame(family + short, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, i) for i, _ in family} | {(2, 1), (2, 2), (2, 3), (3, 2)}
    assert {r.last_word for r in found if r.doc_id == 2} == {30, 62, 74}
