"""Shared helpers: Arrow columns added to a DataFrame, words of a batch of texts, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillroll.sources.storage import new_run_dir


def add_columns(rows: DataFrame, inputs: Sequence[str], fields: Sequence[StructField],
                setup: Callable[[], Callable[..., list]]) -> DataFrame:
    """``rows`` with the columns ``fields``, computed per Arrow batch from the columns ``inputs``.

    ``setup`` runs once per task and returns the function that maps the input
    arrays of a batch to its new columns.  Columns that ``rows`` already has
    under a new name are replaced.
    """
    names, inputs = [f.name for f in fields], list(inputs)
    kept = [c for c in rows.columns if c not in names]
    held = [f"_in_{i}" for i in range(len(inputs))]
    schema = StructType([rows.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            columns = work(*batch.columns[len(kept):])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *map(pa.array, columns)], names=kept + names)

    # An input that is also kept travels once: the copy is only made for replaced columns.
    if all(c in kept for c in inputs):
        at = [kept.index(c) for c in inputs]

        def run_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            work = setup()
            for batch in batches:
                columns = work(*(batch.columns[i] for i in at))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=kept + names)

        return rows.select(*kept).mapInArrow(run_kept, schema)
    return rows.select(*kept, *(rows[c].alias(h) for c, h in zip(inputs, held, strict=True))).mapInArrow(run, schema)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: offsets per text, a code per word, and the distinct words.

    A null text has no words.  Only A-Z are lower-cased.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:  # texts without words
        full = codes != blank
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets - offsets[0]]
        codes = codes[full]
    return offsets - offsets[0], codes, encoded.dictionary


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each ragged row of ``values``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the folder that all executors share, and read back.

    It survives lost executors and lets several readers use one computation.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
