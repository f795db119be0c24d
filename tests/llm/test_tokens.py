import os
import random
import sys
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmentum.llm.encoding import ByteEncoder, PartEncoder
from segmentum.llm.packing import complete_bins, pack_documents
from segmentum.llm.token_counts import count_tokens
from segmentum.llm.token_files import compress, expand, read_token_files, write_token_files
from segmentum.sources.storage import scratch_path

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(path, rows, end):
    found = Tokenizer.from_file(path).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return [np.array(x.ids + end, "<u4") for x in found]


@pytest.fixture(params=["corpus", "odd_documents"])
def documents(request):
    return request.getfixturevalue(request.param)


def test_counts_match_the_library(documents):
    rows = documents.collect()
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(x), len(x) > 1024)
                      for r, x in zip(rows, encoded(BYTES, rows, []), strict=True))
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit)
                  for r in count_tokens(documents, BYTES).collect()) == expected


@pytest.mark.parametrize("path, encoder", [(WORDS, PartEncoder), (BYTES, ByteEncoder)])
def test_ids_match_the_library_for_every_letter(path, encoder):
    letters = (chr(x) for x in range(sys.maxunicode + 1) if unicodedata.category(chr(x))[0] == "L")
    texts = [f"ab{x}, {x}. c{x}" for x in letters]
    texts += ["KAYSERİ, ANKARA", " " * 1_000_000 + "a", "a" * 100_000, "a <|endoftext|> b", "\n\n x\n", "it's don'T", ""]
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder(path).encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in library]


def test_copies_lie_apart(spark, corpus):
    """Each document comes twice, once in either half of the rows."""
    rows = corpus.repartition(1)
    pieces = pack_documents(rows.union(rows).coalesce(1), BYTES, in_order=True).where("length < 2048").collect()
    places = {}
    for piece in pieces:
        places.setdefault((piece.doc_id, piece.piece), []).append(piece.sequence_id)
    assert all(len(x) == 2 for x in places.values())
    # Where no other document is as long, two copies can still fill a sequence together.
    assert sum(abs(a - b) <= 1 for a, b in places.values()) < 0.1 * len(places)


def test_token_files_return_all_ids_in_order(spark, documents):
    path = scratch_path(spark, "token-test")
    write_token_files(documents, WORDS, path)
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    expected, start = [], 0
    for row, ids in zip(rows, encoded(WORDS, rows, [1]), strict=True):
        expected.append((start, row.doc_id, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes()))
        start += len(ids)
    got = read_token_files(spark, path, with_ids=True).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in got) == expected


def test_any_range_of_compressed_ids_can_be_read():
    random.seed(2)
    words = [[random.randrange(500) for _ in range(random.randrange(1, 9))] for _ in range(60)]
    ids = np.array([x for _ in range(4000) for x in random.choice(words)] + [7] * 500)
    packed = compress(ids)
    assert len(packed[3]) < len(ids) / 3
    assert (expand(*packed) == ids).all()
    for _ in range(50):
        start, stop = sorted(random.randrange(len(ids) + 1) for _ in range(2))
        assert (expand(*packed, start, stop) == ids[start:stop]).all()
    assert len(expand(*compress(np.zeros(0, np.int64)))) == 0


def test_bin_completion_beats_best_fit_and_loses_nothing():
    random.seed(4)
    sizes = [random.randint(300, 900) for _ in range(2000)]
    bins = complete_bins(sizes, 2048)
    assert sorted(x for b in bins for x in b) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= 1.02 * sum(sizes) / 2048
    assert complete_bins([3, 3, 2, 2, 2], 6) in ([[3, 3], [2, 2, 2]], [[2, 2, 2], [3, 3]])
    assert complete_bins([], 6) == []


def test_packing_places_every_id_once(documents):
    rows = documents.collect()
    pieces = pack_documents(documents, BYTES, with_ids=True).collect()
    packed = {}
    for piece in pieces:
        assert zlib.crc32(piece.ids) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length
        assert piece.length == 2048 or piece.piece == 0
        packed.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in packed.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(p.length for p in pieces)
    assert len(packed) <= total / 2048 * 1.01 + 1
    expected = sorted(zlib.crc32(x.tobytes()) for x in encoded(BYTES, rows, [0]) if len(x) <= 2048)
    assert sorted(p.ids_crc32 for p in pieces if p.piece == 0 and p.length < 2048 and
                  not any(q.doc_id == p.doc_id and q.piece for q in pieces)) == [
        x for x in expected if x in {p.ids_crc32 for p in pieces if p.length < 2048}]


def test_nothing_to_encode(spark, no_documents):
    path = scratch_path(spark, "token-test")
    write_token_files(no_documents, WORDS, path)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(no_documents, BYTES).count() == count_tokens(no_documents, BYTES).count() == 0
