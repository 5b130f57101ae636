"""Token counts and packing against the tokenizer libraries."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from corpus_rows import SCHEMA, odd_documents, table_texts

from spokeline.llm.corpus import tokenizer_file
from spokeline.llm.packing import pack_documents, sum_of_squares_places
from spokeline.llm.token_counts import token_counts

TRICKY = ["<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>.", "</s> x </s>", "  a  b ", "▁a ▁ b▁", "it's O'RE, ΑΣ. x́. É.,", "a\x1cb\x85c"]
TRICKY += ["ÉCOLE Straße naïve ÿ Ÿ ÷ × ß µ ª l'été", "İi À́b a\u0300 ñ̃ Ǆ éa3é ÀB'S"]


def rows():
    return odd_documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(TRICKY)]


def test_counts_equal_the_library(spark):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    out = token_counts(spark.createDataFrame(rows(), SCHEMA), model, limit=100).collect()
    expected = Counter()
    for i, t, *_ in rows():
        n = len(encode(t or ""))
        expected[i, len((t or "").encode()), n, n > 100] += 1
    assert Counter(map(tuple, out)) == expected


def test_small_caches_change_nothing(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    df = spark.createDataFrame(rows(), SCHEMA)
    usual, small = (token_counts(df, model, table_size=a, cache_size=b) for a, b in ((20_000, 10**6), (3, 7)))
    assert Counter(map(tuple, usual.collect())) == Counter(map(tuple, small.collect()))


def expected_pieces(texts, capacity):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode()).encode
    out = Counter()
    for i, t in texts:
        ids = encode(t or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            out[i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    return out


def check_places(out, capacity):
    places = defaultdict(list)
    for r in out:
        places[r.sequence_id].append((r.offset, r.length))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_packing_keeps_every_token_once(spark):
    out = pack_documents(spark.createDataFrame(rows(), SCHEMA), tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    found = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in out)
    assert found == expected_pieces([r[:2] for r in rows()], 64)
    check_places(out, 64)


def test_packing_of_a_table_is_dense(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")
    docs = spark.read.parquet(path)
    out = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False, group_size=5000).collect()
    assert len({r.doc_id for r in out}) == len(table_texts("sf0.1"))
    least = -(-sum(r.length for r in out) // 4096)
    assert check_places(out, 4096) <= 1.005 * least + 1


def test_placement_rule_picks_the_smallest_sum_of_squares():
    rng = np.random.default_rng(3)
    capacity = 12
    lengths = rng.integers(1, capacity, 300).tolist()
    sequences, offsets = sum_of_squares_places(lengths, capacity)
    fill = {}

    def squares(filled):
        return sum(n * n for gap, n in Counter(capacity - f for f in filled.values()).items() if gap)

    for n, s, o in zip(lengths, sequences.tolist(), offsets.tolist()):
        assert fill.get(s, 0) == o
        options = [squares({**fill, k: f + n}) for k, f in fill.items() if f + n <= capacity]
        options.append(squares({**fill, "new": n}))
        fill[s] = o + n
        assert squares(fill) == min(options)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
