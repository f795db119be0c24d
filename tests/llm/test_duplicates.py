import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from segmentum.llm.components import connected_components
from segmentum.llm.exact_duplicates import CuckooIndex, exact_duplicate_groups
from segmentum.llm.fingerprint_classes import fingerprint_classes
from segmentum.llm.fingerprints import common_words, likeness, signatures
from segmentum.llm.near_duplicates import band_shape, near_duplicate_groups


def roots(links, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def shingle_sets(rows):
    found = {}
    for row in rows:
        words = (row.text or "").encode().lower().split()
        found[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return found


def brute_groups(rows, percent):
    sets = shingle_sets(rows)
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {k: (len(sets[k]), v) for k, v in roots(links, sets).items()}


def test_near_duplicates_match_all_pairs(spark):
    """Copies of a few made-up texts with more and more words changed."""
    random.seed(3)
    rows = []
    for base in range(6):
        words = [f"w{random.randrange(400)}" for _ in range(200)]
        for copy in range(25):
            changed = list(words)
            for _ in range(copy % 7):
                changed[random.randrange(200)] = f"new{random.randrange(9999)}"
            rows.append((base * 100 + copy, " ".join(changed)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, 85).collect()}
    assert got == brute_groups(documents.collect(), 85)


def test_bands_miss_few_pairs_at_any_threshold():
    for percent in range(50, 101):
        rows, count = band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** count <= 0.000041 and rows * count <= 256


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    got = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert len(rows) == odd_documents.count()
    assert [got[i] for i in (1, 2, 3)] == [(1, True), (1, False), (1, False)]
    assert [got[i] for i in (4, 5, 6, 8, 9)] == [(4, True), (5, True), (6, True), (8, True), (8, False)]
    assert got[None] == (None, True)
    assert near_duplicate_groups(no_documents).count() == 0


def test_exact_duplicates_match_a_dictionary(corpus, odd_documents, no_documents):
    for documents in (corpus, odd_documents):
        groups = defaultdict(list)
        for row in documents.collect():
            groups[hashlib.sha256((row.text or "").encode().lower()).hexdigest()].append(row.doc_id)
        got = exact_duplicate_groups(documents).collect()
        assert len(got) == sum(map(len, groups.values()))
        for row in got:
            ids = groups[row.text_sha256]
            largest = max((x for x in ids if x is not None), default=None)
            assert (row.keep_id, row.group_size, row.kept) == (largest, len(ids), row.doc_id == largest)
    assert exact_duplicate_groups(no_documents).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=300))
def test_cuckoo_index_acts_like_a_dictionary(steps):
    index, expected = CuckooIndex(buckets=2), {}
    for adding, number in steps:
        key = hashlib.sha256(bytes([number])).digest()
        if not adding:
            assert index.delete(key) == (expected.pop(key, None) is not None)
        elif index.get(key) is None:
            index.insert([key, number])
            expected[key] = number
        assert len(index) == len(expected)
    assert {k: v for k, v in index} == expected


def test_components_match_union_find(spark):
    random.seed(5)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    expected = roots(links, nodes | {x for link in links for x in link})
    assert {r.doc: r.group for r in got} == {k: v for k, v in expected.items() if k != v}


def test_fingerprint_classes_match_all_pairs(spark, odd_documents, no_documents):
    """Copies of a few made-up texts with words changed, one of them copied very often."""
    random.seed(4)
    rows = []
    for base, copies in enumerate([150, 12, 12, 12, 12]):
        words = [random.choice(["the", "of", f"word{random.randrange(300)}"]) for _ in range(random.randrange(60, 300))]
        for copy in range(copies):
            changed = list(words)
            for _ in range(copy % 9):
                changed[random.randrange(len(words))] = f"new{random.randrange(9999)}"
            rows.append((copy * 10 + base, " ".join(changed[:len(words) - copy % 5 * 4])))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    common = common_words(documents)
    sets = {i: signatures(text.encode(), common) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and likeness(sets[a], sets[b], 0.8)]
    got = {r.doc_id: r.class_id for r in fingerprint_classes(documents, 80).collect()}
    assert got == roots(links, sets) and 5 < len(set(got.values())) < len(got)
    odd = fingerprint_classes(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert {r.doc_id: r.class_id for r in odd} == {x: {2: 1, 3: 1, 9: 8}.get(x, x) for x in [*range(1, 14), None]}
    assert fingerprint_classes(no_documents).count() == 0
