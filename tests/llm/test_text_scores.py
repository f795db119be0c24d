import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmentum.llm import text_scores
from segmentum.llm.text_scores import ALPHABET, ORDER, score_texts
from segmentum.sources import storage

HELD_OUT = "doc_id % 7 = 2"


def words_of(text):
    return (text or "").encode().lower().split()


def slow_scores(rows):
    """The same model, byte by byte with dictionaries."""
    trie, words = defaultdict(Counter), Counter()
    for row in rows:
        if row.doc_id is None or row.doc_id % 7 != 2:
            words.update([*words_of(row.text), b"\n"])
            stream = b"\n" * ORDER + b" ".join(words_of(row.text)) + b"\n"
            for at in range(ORDER, len(stream)):
                for length in range(ORDER + 1):
                    trie[stream[at - length:at]][stream[at]] += 1

    def chance(context, byte):
        excluded, result = set(), 1.0
        for length in range(len(context), -1, -1):
            seen = {k: v for k, v in trie.get(context[len(context) - length:], {}).items() if k not in excluded}
            if not seen:
                continue
            total = 2 * sum(seen.values())
            if byte in seen:
                return result * (2 * seen[byte] - 1) / total
            result *= len(seen) / total
            excluded |= set(seen)
        return result / (ALPHABET - len(excluded))

    total = sum(words.values())
    for row in rows:
        tokens = [*words_of(row.text), b"\n"]
        stream = b"\n" * ORDER + b" ".join(tokens[:-1]) + b"\n"
        yield (row.doc_id or 0, len(tokens), sum(x in words for x in tokens), total,
               sum(math.log10((words[x] + 1) / (total + len(words) + 1)) for x in tokens),
               sum(math.log10(chance(stream[i - ORDER:i], stream[i])) for i in range(ORDER, len(stream))))


@pytest.mark.parametrize("block_bytes", [3000, 8_000_000])
def test_scores_match_a_plain_trie(corpus, odd_documents, block_bytes, monkeypatch):
    """The smaller blocks also need several rounds of merging."""
    monkeypatch.setattr(text_scores, "MERGED", 4 if block_bytes < 10_000 else 64)
    for documents in (corpus.where("doc_id % 10 = 2 and length(text) < 5000"), odd_documents.where("not doc_id <=> 7")):
        got = sorted(score_texts(documents, F.expr(HELD_OUT), block_bytes).collect(),
                     key=lambda r: (r.doc_id or 0, r.score))
        expected = sorted(slow_scores(documents.collect()), key=lambda r: (r[0], r[-1]))
        assert len(got) == len(expected)
        for row, known in zip(got, expected, strict=True):
            assert (row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens) == known[:4]
            assert row.base_score == pytest.approx(known[4], rel=1e-9)
            assert row.score == pytest.approx(known[5], rel=1e-5)


def test_held_out_bytes_cost_less_than_by_their_frequency(corpus):
    rows = score_texts(corpus, F.expr(HELD_OUT)).join(corpus, "doc_id").where("held_out").collect()
    texts = [b" ".join(words_of(r.text)) + b"\n" for r in rows]
    counts, size = Counter(b"".join(texts)), sum(map(len, texts))
    assert sum(r.score for r in rows) > 0.9 * sum(n * math.log10(n / size) for n in counts.values())


def test_few_blocks_are_written_and_read_at_once(corpus, monkeypatch):
    written = []

    def keep(df, path, **options):
        written.append(storage.materialise(df, path, **options))
        return written[-1]

    monkeypatch.setattr(text_scores, "materialise", keep)
    score_texts(corpus.limit(200).coalesce(1), F.expr(HELD_OUT), 3000)
    blocks = written[0].groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert blocks[0] > 20 and blocks[1] <= text_scores.FILE_BLOCKS


def test_long_texts_and_no_texts(odd_documents, no_documents):
    assert score_texts(odd_documents, F.expr(HELD_OUT)).where("score < 0").count() == odd_documents.count()
    assert score_texts(no_documents, F.expr(HELD_OUT)).count() == 0
    # With nothing to learn from, all bytes are equally likely.
    only = score_texts(odd_documents.where("doc_id = 9"), F.expr(HELD_OUT)).first()
    assert only.train_tokens == 0 and only.score == pytest.approx(-4 * math.log10(ALPHABET))
