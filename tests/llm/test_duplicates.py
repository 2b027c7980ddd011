"""Near-duplicate documents and lines against brute force, and fingerprints."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from cabtrail.llm.components import connected_components, deal_families
from cabtrail.llm.fingerprints import K_GRAM, WINDOW, fingerprint_documents, likeness, winnow
from cabtrail.llm import line_dedup
from cabtrail.llm.line_dedup import (
    HashedLines,
    _meetings,
    allowed_edits,
    deduplicate_lines,
    first_near_lines,
    may_be_near,
    meeting_keys,
    near_pairs,
    segment_keys,
    within_edits,
)
from cabtrail.llm.near_duplicates import near_duplicate_components
from tests.llm.helpers import ODD_TEXTS, documents, prose


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def _brute_components(texts):
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for i in range(12):
        base = prose(i, 80)
        texts += [base, base.upper(), *(_edited(base, rng, k) for k in (1, 1, 2, 3, 5))]
    found = {r.doc_id: r for r in near_duplicate_components(documents(spark, texts, component="clash")).collect()}
    assert [found[i].component_id for i in range(len(texts))] == _brute_components(texts)
    assert all(r.n_shingles == len(_shingles(texts[i])) and r.kept == (r.component_id == i) for i, r in found.items())


def test_near_duplicates_of_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(none).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicate_components(rows).collect()) == [(0, True), (1, True), (1, True)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
    assert len(found) == 51


def test_parts_of_a_large_family_all_meet(spark):
    members = spark.createDataFrame([(i, 10, 0) for i in range(40)], "id long, size long, component long")
    blocks = {}
    for r in deal_families(members, 100).collect():
        blocks.setdefault(r.block, set()).add(r.id)
    assert len(blocks) > 1
    assert all(any({i, j} <= b for b in blocks.values()) for i in range(40) for j in range(i))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_and_segments_miss_nothing():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randint(0, 12)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            k = rng.randint(0, len(b))
            b[k : k + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
        b = "".join(b)
        for edits in (1, 2, 3):
            assert within_edits(a, b, edits) == (_distance(a, b) <= edits)
        long = "".join(rng.choices("abcdefgh", k=40))
        near = long[:7] + rng.choice(["", "x", "xy"]) + long[8:]
        keys = segment_keys(HashedLines([long + "\n" + near]), np.arange(2)).tolist()
        assert set(keys[0]) & set(keys[1])


def _with_edits(line, rng, edits):
    """The line with exactly so many edits, at different places."""
    letters = list(line)
    for k in sorted(rng.sample(range(1, len(line) - 1), edits), reverse=True):
        letters[k : k + rng.randint(0, 1)] = rng.choice("#@")
    return "".join(letters)


def test_pairs_compared_at_once_equal_single_ones(monkeypatch):
    monkeypatch.setattr(line_dedup, "_MANY_PAIRS", 2)
    rng = random.Random(4)
    lines = []
    for size in (20, 25, 60, 100, 300, 700):
        for _ in range(40):
            line = "".join(rng.choices("abcdefg", k=size))
            lines += [line, _with_edits(line, rng, rng.randint(0, size // 15))]
    first, second = np.array([(i, j) for i in range(len(lines)) for j in (i ^ 1, (i + 7) % len(lines))]).T
    found = near_pairs(HashedLines(["\n".join(lines)]), first, second)
    expected = [within_edits(lines[i], lines[j], allowed_edits(max(len(lines[i]), len(lines[j])))) for i, j in zip(first, second, strict=True)]
    assert found.tolist() == expected and 100 < sum(expected) < len(expected) - 100


def test_most_lines_at_the_very_limit_are_found():
    rng = random.Random(9)
    for size in (60, 100, 250, 500, 1000):
        lines = [prose(1000 * size + i, size // 4)[: size - 1] + "." for i in range(200)]
        edited = [_with_edits(line, rng, allowed_edits(len(line))) for line in lines]
        near = [within_edits(a, b, allowed_edits(max(len(a), len(b)))) for a, b in zip(lines, edited, strict=True)]
        leader = first_near_lines(lines + edited)[200:]
        assert (leader == np.arange(200))[near].mean() >= 0.9, size


def test_lines_with_evenly_spread_edits_share_a_key():
    for size in (100, 250, 500, 1000):
        lines = [prose(1000 * size + i, size // 4)[: size - 1] + "." for i in range(300)]
        edits = allowed_edits(size)
        places = {int((k + 0.5) * size / edits) for k in range(edits)}
        edited = ["".join("#" if k in places else c for k, c in enumerate(line)) for line in lines]
        keys, owner = meeting_keys(HashedLines(lines + edited), np.arange(600))
        own = [set(keys[owner == i].tolist()) for i in range(600)]
        assert np.mean([bool(own[i] & own[i + 300]) for i in range(300)]) >= 0.93, size


def test_shapes_never_part_near_lines_but_most_others():
    rng = random.Random(6)
    lines = [prose(i, 12 + i % 200) for i in range(400)]
    edited = [_with_edits(line, rng, rng.randint(0, allowed_edits(len(line)))) for line in lines]
    shapes = HashedLines(["\n".join(lines + edited)]).shapes
    near = [within_edits(a, b, allowed_edits(max(len(a), len(b)))) for a, b in zip(lines, edited, strict=True)]
    a, b = np.minimum(shapes[:400], shapes[400:]), np.maximum(shapes[:400], shapes[400:])
    assert sum(near) > 300 and may_be_near(a, b)[1][near].all()
    # Lines of as many words; the longest ones go by length alone.
    told = np.array([len(line) < 900 for line in lines])
    others = np.roll(shapes[:400], 200)
    assert may_be_near(np.minimum(shapes[:400], others), np.maximum(shapes[:400], others))[1][told].mean() < 0.1


def test_lines_that_share_a_key_by_chance_are_not_linked():
    lines = [prose(i, 20 + 2 * i) for i in range(60)]
    crowd = [prose(99, 60) + "".join(tail) for tail in itertools.product("ab", repeat=5)]
    hashed = HashedLines(["\n".join(lines + crowd)])
    rows = sorted(zip([1] * len(hashed.flat), hashed.shapes.tolist(), range(len(hashed.flat)), strict=True))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 7], strict=True)], names=["key", "shape", "line"]) for i in range(0, len(rows), 7)]
    links = {(a, b) for batch in _meetings(batches) for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True)}
    assert sum(min(link) < 60 for link in links) < 20
    reached = {60}
    for _ in crowd:
        reached |= {x for link in links if reached & set(link) for x in link}
    assert reached >= set(range(60, 92))


def test_many_lines_under_one_key_are_told_apart():
    lines = [prose(i, 60)[:90] for i in range(100)]
    hashed = HashedLines(["\n".join(lines)])
    rows = sorted(zip([1] * len(lines), hashed.shapes.tolist(), range(len(lines)), strict=True))
    links = list(_meetings([pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["key", "shape", "line"])]))
    assert sum(batch.num_rows for batch in links) < 40


def test_lines_that_go_have_a_near_one_that_stays(spark):
    # Every line is two edits away from the one before.
    line = prose(7, 20)[:48]
    steps = ["".join("#" if k % 3 == 0 and k < 6 * i else c for k, c in enumerate(line)) for i in range(8)]
    docs = documents(spark, steps)
    kept = [r.text for r in deduplicate_lines(docs).orderBy("doc_id").collect()]
    stay = [a for a, b in zip(steps, kept, strict=True) if a == b]
    assert 1 < len(stay) < len(steps)
    assert all(b == a or any(within_edits(a, other) for other in stay) for a, b in zip(steps, kept, strict=True))


def test_repeated_lines_go_but_copies_and_first_ones_stay(spark):
    notice = "All rights of this made-up notice are reserved by nobody."
    own = [prose(i, 40) for i in range(5)]
    texts = [f"{own[0]}\n{notice}", f"{own[1]}\n{notice[:-2]}y!", f"{notice}\n{own[2]}", own[0], None, "", own[3], own[4]]
    docs = documents(spark, texts, removed="clash")
    result = deduplicate_lines(docs, spare_copies=True)
    assert result.columns == docs.columns
    kept = {r.doc_id: r.text for r in result.collect()}
    assert [kept[i] for i in range(8)] == [texts[0], own[1], own[2], own[0], None, "", own[3], own[4]]
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_every_repeated_line_goes_unless_copies_are_spared(spark):
    lines = [prose(i, 30) for i in range(12)]
    sources = ["\n".join(lines[i : i + 4]) for i in (0, 4, 8)]
    # The fourth text is put together from three others, the fifth copies one.
    docs = documents(spark, [*sources, "\n".join([lines[0], lines[5], "own", lines[10]]), sources[1]])
    assert [r.text for r in deduplicate_lines(docs).orderBy("doc_id").collect()] == [*sources, "own", ""]
    assert [r.text for r in deduplicate_lines(docs, spare_copies=True).orderBy("doc_id").collect()] == [*sources, "own", sources[1]]


def test_long_lines_may_differ_by_more_edits(spark):
    rng = random.Random(5)
    firsts = [prose(100 + i, words) for i, words in enumerate((15, 30, 60, 90, 300))]
    edited = []
    for line in firsts:
        words = line.split(" ")
        for k in rng.sample(range(len(words)), len(words) // 60 + 1):
            words[k] = words[k][:-2] + "qxz"
        edited.append(" ".join(words))
    others = [" ".join(line.split(" ")[: len(line.split(" ")) // 2]) + " " + prose(200 + i, 40) for i, line in enumerate(firsts)]
    texts = [f"{prose(300 + i)}\n{line}" for i, line in enumerate(firsts + edited + others)]
    kept = [r.text for r in deduplicate_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [t.split("\n")[0] if 5 <= i < 10 else t for i, t in enumerate(texts)]


def test_shared_passages_share_fingerprints(spark):
    passage = prose(9, 40)[: K_GRAM + WINDOW - 1]
    one, other = winnow("before " * 30 + passage + prose(1)), winnow(prose(2) + passage + " after" * 30)
    assert likeness(one, other) > 0
    assert likeness(winnow(""), winnow("")) == 1 and likeness(winnow(""), winnow("a")) == 0
    text = prose(4, 300)
    for entry in winnow(text).tolist():
        place = entry & 0xFFFFFFFF
        assert winnow(text[place : place + K_GRAM])[0] >> np.uint64(32) == entry >> 32


def test_edited_texts_take_from_the_next_document(spark):
    texts = [t or "" for t in ODD_TEXTS] + [prose(i) for i in range(40)]
    found = {r.doc_id: r for r in fingerprint_documents(documents(spark, texts).repartition(5)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        cut, after = len(text) // 3, texts[i - 1]
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
    assert fingerprint_documents(documents(spark, ["a"]).limit(0)).count() == 0
