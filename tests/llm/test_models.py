import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from segmentum.llm import language
from segmentum.llm.fingerprints import common_words, fingerprint_documents, likeness, signatures
from segmentum.llm.language import identify_languages
from segmentum.llm.toxicity import score_toxicity
from segmentum.llm.words import hash_terms, split_words

HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"


def test_backpropagation_matches_differences():
    random = np.random.default_rng(0)
    model = {k: v.astype(np.float64) for k, v in language._start(3).items()}
    data, labels = random.integers(0, 256, (6, 4)), np.array([0, 1, 2, 1])

    def loss():
        logits = sum(language._read(model, way, data) for way in ("forward", "backward")) + model["bias"]
        return -np.log(language._softmax(logits)[:, labels, np.arange(4)]).mean()

    slopes = language._gradients(model, data, labels)
    for name, weights in model.items():
        place = (0, data[2, 1]) if "table" in name else (0, 0)
        value = weights[place]
        weights[place] = value + 0.03
        above = loss()
        weights[place] = value - 0.03
        assert abs((above - loss()) / 0.06 - slopes[name][place]) < 1e-3
        weights[place] = value


def test_languages_of_held_out_documents(corpus):
    rows = identify_languages(corpus, F.expr(HELD_OUT)).join(corpus, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(odd_documents, no_documents):
    rows = identify_languages(odd_documents, F.expr(HELD_OUT)).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {4, 5, 6, 10}
    signs = odd_documents.limit(2).withColumn("text", F.lit("½ ² ① ٣ _"))
    assert {r.lang_pred for r in identify_languages(odd_documents.union(signs), F.expr(HELD_OUT))
            .where("score = 0").collect()} == {"und"}
    assert identify_languages(signs, F.expr(HELD_OUT)).where("lang_pred = 'und' and score = 0").count() == 2
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled, F.expr(HELD_OUT)).collect()} == {"und"}
    assert identify_languages(no_documents, F.expr(HELD_OUT)).count() == 0


def test_documents_without_labels_stay(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    for documents in (odd_documents, unlabelled):
        kept = {r.doc_id for r in known_language(spark, documents, "").collect()}
        assert kept == {1, 2, 3, 7, 8, 9, 11, 12, 13, None}
    # Documents without a language get the predicted one, the others keep theirs.
    assert {r.lang for r in known_language(spark, odd_documents, "").where("doc_id is not null").collect()} == {"en"}


def test_toxicity_of_held_out_documents(spark):
    """Texts made up for the test; a few invented insults mark the toxic ones."""
    random = np.random.default_rng(1)
    rows, labels = [], []
    for number in range(1500):
        words = [f"word{x}" for x in random.integers(0, 300, 40)]
        toxic = int(number % 5 == 0)
        if toxic:
            words[random.integers(40)] = f"grobnik{random.integers(3)}"
        rows.append((number, " ".join(words)))
        labels.append((number, toxic))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = score_toxicity(documents, labels, F.expr(HELD_OUT)).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.97


def test_toxicity_of_odd_rows(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 0), (5, 0), (99, 1)], "doc_id long, toxic int")
    rows = score_toxicity(odd_documents, labels, F.expr(HELD_OUT)).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (4, 5, 6)}) == 1
    assert {r.score for r in score_toxicity(odd_documents, labels.where("false"), F.expr(HELD_OUT)).collect()} == {0.5}
    assert score_toxicity(no_documents, labels, F.expr(HELD_OUT)).count() == 0


def test_fingerprints_compare_with_the_next_document(corpus, odd_documents, no_documents):
    large = corpus.withColumn("doc_id", F.col("doc_id") + F.lit(1 << 60))
    for documents in (corpus, large, odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])):
        rows = sorted(documents.collect(), key=lambda r: -r.doc_id)
        got = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
        assert len(got) == len(rows)
        common = common_words(documents)
        for row, following in zip(rows, rows[1:] + rows[:1], strict=True):
            text, other = row.text or "", following.text or ""
            edited = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
            found = got[row.doc_id]
            assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert found.near_edited == likeness(signatures(text.encode(), common), signatures(edited.encode(), common))
            assert found.near_next == likeness(signatures(text.encode(), common), signatures(other.encode(), common))
    assert fingerprint_documents(odd_documents).count() == odd_documents.count()
    assert fingerprint_documents(no_documents).count() == 0


def test_anchors_are_the_most_frequent_words(corpus, no_documents):
    counts = Counter(w for r in corpus.collect() for w in hash_terms(split_words((r.text or "").encode())).tolist())
    total, before, expected = sum(counts.values()), 0, set()
    for word, number in sorted(counts.items(), key=lambda x: (-x[1], np.uint64(x[0]).astype(np.int64))):
        if before < total / 3 and number * 1000 >= total:
            expected.add(word)
        before += number
    assert set(common_words(corpus).tolist()) == expected and len(expected) > 20
    assert len(common_words(no_documents)) == 0


def test_edits_of_texts_without_anchors_stay_alike():
    words = [f"word{i}" for i in range(300)]
    none = np.zeros(0, np.uint64)
    edited = words[:200] + ["other"] * 100
    assert 0.4 < likeness(*(signatures(" ".join(x).encode(), none) for x in (words, edited))) < 1
    assert len(signatures(b"two words", none)) == 1 and len(signatures(b"", none)) == 0


def test_likeness_is_jaccard():
    a, b = np.array([1, 2, 3, 5]), np.array([2, 3, 4])
    assert likeness(a, b) == 2 / 5
    assert likeness(a, b, 0.5) == 0 and likeness(a, a, 0.9) == 1
    assert likeness(a[:0], b[:0]) == 1 and likeness(a, b[:0]) == 0
