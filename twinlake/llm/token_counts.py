"""Token counts of whole texts.

Counting needs no ids, so only lengths leave the workers. Texts are taken in groups of
about equal bytes, whatever their number, and cut where no token can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from twinlake.llm import bpe
from twinlake.llm.words import slices, text_buffer
from twinlake.sources.catalog import read_table


def count_tokens(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit): one row for each row of ``texts``.

    ``vocabulary`` is the path of a ``.json`` or ``.model`` file. A NULL text counts as
    empty and has 0 tokens. Repeated rows are counted each; other columns don't matter.
    """
    shipped = bpe.ship(texts.sparkSession, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.loaded(shipped)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = np.diff(text_buffer(part.column("text"))[1])
                tokens = np.array([len(tokenizer.ids(t or "")) for t in part.column("text").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                    [key, "n_bytes", "n_tokens", "over_limit"])

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(texts[key].alias("key"), texts[text].alias("text"))
            .mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the 50,257-id byte-level vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), bpe.vocabulary_path("byte_bpe_50k.json"))
