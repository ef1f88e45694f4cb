"""Fixed-length token sequences in an Arrow IPC file: a stream of record batches with an index in the footer.

Documents are packed contiguously. Each row is one sequence:

* ``input_ids``: a fixed-size list of token ids.
* ``attention_mask``: a fixed-size list of booleans, false for the zero padding in a file's last sequence.
* ``doc_ids`` and ``doc_starts``: the ids and start offsets of the documents that begin in the sequence.

Every batch except the last has the same number of rows, so a reader can seek directly to any sequence.
Reads from a memory-mapped file are zero-copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from strayscope.llm.ragged import RaggedArray
from strayscope.sources.files import resolve_arrow_path


@dataclass(frozen=True)
class SequenceLayout:
    sequence_length: int = 2_048
    batch_rows: int = 256

    def schema(self, id_type: pa.DataType) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(id_type, self.sequence_length),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )


class SequenceWriter:
    """Packs documents into a new file, buffering less than one batch between calls."""

    def __init__(
        self, uri: str, layout: SequenceLayout, id_type: type[np.unsignedinteger]
    ) -> None:
        filesystem, path = resolve_arrow_path(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._layout = layout
        self._schema = layout.schema(pa.from_numpy_dtype(id_type))
        self._sink = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._ids = np.zeros(0, id_type)
        self._starts = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_docs = self.n_tokens = self.n_sequences = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        with self._sink, self._writer:
            if exc_type is None and len(self._ids):
                self._write_batch(len(self._ids))

    def add(self, doc_ids: pa.Array, tokens: RaggedArray) -> None:
        """Append documents. Each must have at least one token."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + tokens.offsets[:-1]]
        )
        self._ids = np.concatenate([self._ids, tokens.values.astype(self._ids.dtype)])
        self.n_docs += len(tokens)
        self.n_tokens += len(tokens.values)
        while len(self._ids) >= (
            batch_tokens := self._layout.sequence_length * self._layout.batch_rows
        ):
            self._write_batch(batch_tokens)

    def _write_batch(self, n_tokens: int) -> None:
        length = self._layout.sequence_length
        token_ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % length))
        doc_offsets = np.searchsorted(
            self._starts, np.arange(0, len(token_ids) + 1, length)
        ).astype(np.int32)
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(token_ids, length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(token_ids)) < n_tokens, length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                doc_offsets, (self._starts[:n_docs] % length).astype(np.int32)
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = self._ids[n_tokens:], self._starts[n_docs:] - n_tokens
        self._doc_ids = self._doc_ids[n_docs:]
        self.n_sequences += len(token_ids) // length


class SequenceFile:
    """Random-access reader of a sequence file, for training data loaders. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        filesystem, path = resolve_arrow_path(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        batch_index, row = divmod(index, self._batch_rows)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(f"no sequence {index} in this file")
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield batches of document ids and their tokens, in file order."""
        pending_id = pa.array([], pa.int64())
        pending_chunks = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            token_ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            starts_by_row = RaggedArray.of_lists(batch["doc_starts"])
            starts = (
                starts_by_row.owners * batch["input_ids"].type.list_size
                + starts_by_row.values
            )
            if len(starts):
                doc_ids = pa.concat_arrays([pending_id, batch["doc_ids"].flatten()])
                offsets = np.append(
                    np.zeros(len(pending_id), np.int64),
                    starts + sum(map(len, pending_chunks)),
                )
                yield doc_ids[:-1], RaggedArray(
                    np.concatenate([*pending_chunks, token_ids[: starts[-1]]]), offsets
                )
                pending_id = doc_ids[-1:]
                pending_chunks = []
                token_ids = token_ids[starts[-1] :]
            pending_chunks.append(token_ids)
        remaining_tokens = np.concatenate(pending_chunks)
        yield pending_id, RaggedArray(
            remaining_tokens, np.array([0, len(remaining_tokens)])
        )
