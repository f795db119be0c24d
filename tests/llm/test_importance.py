import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from segmentum.llm.importance import hash_runs, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in runs]


def slow_sample(documents, target):
    """The same sample from whole texts, run by run."""
    found = [(r.doc_id, *features(r.text)) for r in documents]
    s, t = (Counter(x for _, f in rows for x in f) for rows in
            ([x[1:] for x in found], [features(r.text) for r in target]))
    whole, wanted = s.total() + 10_000, t.total() + 10_000
    gains = [math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted))) for b in range(10_000)]
    rows = []
    for doc_id, words, buckets in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     None, words])
    eligible = sorted((r for r in rows if r[-1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:5 * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is not None, x or 0) for x in r])


def test_checksums_of_runs():
    words = [b"a", b"x" * 200, "né".encode(), b"end"]
    owner = np.array([0, 0, 0, 1])
    runs = [(first, found) for firsts, sums in hash_runs(words, owner) for first, found in zip(firsts, sums, strict=True)]
    expected = [(i, zlib.crc32(b" ".join(words[i:j]))) for n in (1, 2, 3) for i in range(4)
                if (j := i + n) <= (3 if i < 3 else 4)]
    assert runs == expected


@pytest.mark.parametrize("name", ["corpus", "odd_documents"])
def test_sample_matches_whole_texts(spark, small, name, request):
    documents = request.getfixturevalue(name)
    target = spark.read.parquet(f"{small}/benchmark.parquet")
    assert in_order(resample(documents, target).collect()) == in_order(slow_sample(documents.collect(), target.collect()))


def test_runs_across_short_and_empty_lines(spark):
    """Texts made up for the test, with one common line and lines of fewer words than a run."""
    rows = [(i, f"same line here now\n\nA\n \nb c\n{' '.join(f'w{j}' for j in range(i))}\nsame line here now") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("a b c\nw1 w2",), (None,)], "text string")
    got = resample(documents, target).collect()
    assert in_order(got) == in_order(slow_sample(documents.collect(), target.collect()))
    assert sum(r["rank"] is not None for r in got) == 2


def test_nothing_to_draw(odd_documents, no_documents):
    assert resample(no_documents, odd_documents).count() == 0
    assert resample(odd_documents, no_documents).count() == odd_documents.count()
