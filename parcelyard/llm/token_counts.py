"""Token counts of whole texts for a SentencePiece model.

No piece of the vocabulary has a space after another character, so a text can
be cut before each run of spaces and the parts tokenised by themselves.  Most
parts are vocabulary strings that are known to encode alone as one token:
these are counted at once, and only the others go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.pretokens import distinct, space_led_starts
from parcelyard.llm.textarrays import slices

SPACE = "▁"
SLICE_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _model(proto: bytes) -> tuple[sentencepiece.SentencePieceProcessor, frozenset[str]]:
    """The model and the strings proved to encode alone as one token."""
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("a piece of this model spans a space, so its texts can't be cut at spaces")
    led = [p.replace(SPACE, " ") for p in pieces if p.startswith(SPACE) and p != SPACE]
    # The model puts one space before what it encodes.
    alone = frozenset(p for p, ids in zip(led, model.encode([p[1:] for p in led], num_threads=1)) if len(ids) == 1)
    return model, alone


def _last_space(model: sentencepiece.SentencePieceProcessor) -> int:
    """Tokens of a single space at the end of a text."""
    return len(model.encode("a ")) - len(model.encode("a"))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every ``text`` as the SentencePiece library gives them.

    No begin or end token is added, and strings of special tokens are plain
    text.  Needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as an empty one, which has no tokens.  Returns ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model_file`` is read where the job is built and sent to the executors.
    """
    with open(model_file, "rb") as file:
        proto = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, alone = _model(proto)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            totals = []
            for _, part in slices(led, SLICE_CHARS):
                starts = space_led_starts(part)
                words, number = distinct(part, starts)
                words = [w.replace(SPACE, " ") for w in words]
                tokens = np.ones(len(words), dtype=np.int64)
                rest = [k for k, w in enumerate(words) if w not in alone]
                ids = model.encode([words[k][1:] for k in rest], num_threads=1)
                tokens[rest] = [len(x) for x in ids]
                tokens[[w == " " for w in words]] = _last_space(model)  # a space and its visible sign are two words here
                upto = np.concatenate([[0], np.cumsum(tokens[number])])
                totals.append(np.diff(upto[np.searchsorted(starts, part.offsets)]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array(np.concatenate(totals) if totals else [], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
