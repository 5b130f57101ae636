"""Token counts of documents under a sentencepiece vocabulary.

No piece of the vocabulary continues past the end of a word into the space
after it, so the tokens of a text are those of its pre-tokens (a run of spaces
with the word that follows it), one by one. Lengths of pre-tokens are looked up
in two tiers on the reading side, and no pre-token is ever shuffled:

1. a compact table of frequent pre-tokens, made once from the vocabulary's
   whole words in its order of frequency and broadcast; ``table_size`` bounds it;
2. a cache in each Python worker, filled by encoding each missed pre-token
   once; ``cache_size`` bounds it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import Remembered, slices

SPACE = "▁"  # how the vocabulary writes a space
PRE_TOKEN = re.compile(f"[ {SPACE}]+[^ {SPACE}]+|[ {SPACE}]+$")

_caches: dict[tuple[int, int], Remembered] = {}


def _encoder(model: bytes):
    import sentencepiece

    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    # Encoding puts a space before a text that isn't empty; it is the first one of the pre-token.
    return lambda pre_token: len(encode(pre_token[1:])) if len(pre_token) > 1 else 1


def frequent_lengths(model: bytes, table_size: int) -> dict[str, int]:
    """Token counts of the ``table_size`` most frequent whole words of the vocabulary."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in range(pieces.get_piece_size())):
        raise ValueError("pieces of this vocabulary run across spaces, so pre-tokens can't be counted one by one")
    length, table = _encoder(model), {}
    for i in range(pieces.get_piece_size()):
        word = pieces.id_to_piece(i)
        if len(table) >= table_size:
            break
        if word.startswith(SPACE) and word.strip(SPACE):
            pre_token = word.replace(SPACE, " ")
            table[pre_token] = length(pre_token)
    return table


def token_counts(
    docs: DataFrame,
    model: bytes,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_size: int = 20_000,
    cache_size: int = 1_000_000,
) -> DataFrame:
    """``(<id_col>, n_bytes, n_tokens, over_limit)``, one row per row of ``docs``.

    ``model`` is the content of the vocabulary file. Special strings inside a
    text are ordinary text; no begin or end token is counted. A null text
    counts as empty and has no tokens. Rows with null or repeated ids keep
    their own counts.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, frequent_lengths(model, table_size)))
    out = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches):
        import pyarrow as pa

        model, frequent = shared.value
        key = (hash(model), cache_size)
        if key not in _caches:
            _caches[key] = Remembered(_encoder(model), cache_size)
        get, rest = frequent.get, _caches[key]
        for whole in batches:
            for batch in slices(whole, "text"):
                counts = []
                for text in batch.column("text").to_pylist():
                    pre_tokens = PRE_TOKEN.findall(" " + text) if text else ()
                    counts.append(sum([get(p) or rest[p] for p in pre_tokens]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    out = out.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    kind = out.schema["id"].dataType.simpleString()
    return out.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
