"""Token ids of a corpus as flat binary files that a training job maps into memory.

The folder holds, for each part ``00000``, ``00001``, ... of the corpus in ascending ``doc_id`` order:

* ``tokens-<part>.bin``: the ids one after another, little-endian, 16 bits each if the vocabulary fits, else 32;
* ``offsets-<part>.bin``: where each document starts and the last one ends, counted from the start of the whole
  corpus, as unsigned 64-bit integers;
* ``documents-<part>.bin``: the documents' ids as signed 64-bit integers.

Every task writes the tokens of its own range of ids.  Only the number of tokens in each part passes through the
driver, where prefix sums give the parts' bases.  A task that runs again writes the same bytes under the same name.

A null text is empty and holds the end id alone.  A null ``doc_id`` comes first and is stored as the smallest 64-bit
integer.  Rows that repeat a ``doc_id`` stay next to each other, ordered by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.storage import open_store
from tickerlake.llm.tokens import tokenizer

NO_ID = -(1 << 63)
#: Ids handed to Spark at once when files are read.
BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class TokenFiles:
    """A written folder: its path, the bits of an id, and each part's first token position."""

    path: str
    id_bits: int
    bases: tuple[int, ...]


def _write(path: str, name: str, chunks: Iterator[np.ndarray]) -> None:
    """Write under a name of this attempt, then rename, so that a half-written file is never read."""
    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(draft) as out:
        for chunk in chunks:
            out.write(chunk.tobytes())
    store.move(draft, f"{folder}/{name}")


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> TokenFiles:
    """Encode every text, append ``end_id`` to it, and write the ids in ascending order of document."""

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), tokenizer(tokenizer_path)
        ids, lengths = [], []

        def tokens() -> Iterator[np.ndarray]:
            for batch in batches:
                ids.extend(batch.column(0).to_pylist())
                for text in batch.column(1):
                    found = encoder.encode(text.as_py() or "")
                    lengths.append(len(found) + 1)
                    yield found
                    yield np.array([end_id], encoder.kind)

        _write(path, f"tokens-{part:05d}.bin", tokens())
        _write(path, f"documents-{part:05d}.bin", iter([np.array([NO_ID if i is None else i for i in ids], "<i8")]))
        # Counted from the part's own start until all parts are known.
        ends = np.cumsum([0, *lengths], dtype="<u8")
        _write(path, f"lengths-{part:05d}.bin", iter([ends]))
        yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [int(ends[-1])], "bits": [8 * encoder.kind.itemsize]})

    ordered = documents.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    written = sorted(ordered.mapInArrow(encode_part, "part long, tokens long, bits long").collect())
    bases = tuple(accumulate((row.tokens for row in written), initial=0))[:-1]

    def write_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                ends = _map(path, f"lengths-{part:05d}.bin", "<u8")
                _write(path, f"offsets-{part:05d}.bin", iter([ends + np.uint64(bases[part])]))
            yield batch

    spark = documents.sparkSession
    if written:
        spark.range(0, len(written), 1, len(written)).mapInArrow(write_offsets, "part long").count()
    return TokenFiles(path, written[0].bits if written else 16, bases)


def _map(path: str, name: str, kind: str) -> np.ndarray:
    """The numbers of a file, mapped into memory where the store allows it."""
    store, folder = open_store(path)
    with store.open_input_file(f"{folder}/{name}") as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.column(0).to_pylist()):
            tokens = _map(files.path, f"tokens-{part:05d}.bin", f"<u{files.id_bits // 8}")
            ids = _map(files.path, f"documents-{part:05d}.bin", "<i8")
            offsets = _map(files.path, f"offsets-{part:05d}.bin", "<u8").astype("<i8")
            local = offsets - offsets[0]
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(local, local[first] + BATCH_IDS, "right")) - 1)
                last = min(last, len(ids))
                rows = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(local[first:last], local[first + 1 : last + 1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first:last], mask=ids[first:last] == NO_ID),
                        pa.array(offsets[first:last]),
                        pa.array(np.diff(offsets[first : last + 1])),
                        pa.array(rows, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    parts = len(files.bases)
    return spark.range(0, parts, 1, max(1, parts)).mapInArrow(read_part, schema)
