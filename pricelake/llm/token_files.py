"""Reads and writes a corpus as files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

Each file is a sequence of little-endian sections:

    words      uint64[]      the encoded ids of all its documents, concatenated
    blocks     int64[][3]    the id, word and escape offsets of each block, plus the end offsets
    starts     int64[]       the token offset of each document, plus the end offset
    doc_ids    int64[]       the non-null document ids; documents with a null id come last
    escapes    uint32[]      the ids that were too large to pack
    trailer                  the number of values in each section as five int64, then the magic bytes `S8BTOK01`

The `_manifest` Parquet table in the folder lists each file with its global token offset. It is written last and
readers only open the files it lists, so orphaned files from failed tasks are never read.
"""

import struct
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.corpus import (
    Batches,
    document_id,
    document_text,
    map_texts,
    create_output_dir,
    shuffle_partitions,
)
from pricelake.llm.simple8b import decode, encode
from pricelake.llm.tokenizer import TextEncoder, broadcast_encoder
from pricelake.llm.words import to_binary_array, lengths_to_offsets, chunk_spans
from pricelake.sources.storage import Location

_MAGIC = b"S8BTOK01"
_TRAILER_FORMAT = "<5q8s"
_SECTION_DTYPES = {
    "words": "<u8",
    "blocks": "<i8",
    "starts": "<i8",
    "doc_ids": "<i8",
    "escapes": "<u4",
}
_IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = 2**27,
) -> None:
    """Encode every document, append `end_id`, and write the files into `folder`, which must be new or empty.

    A null or empty text encodes to just `end_id`. Rows with the same id are ordered by text hash, and null ids
    sort last. Files roll over at a document boundary soon after reaching `ids_per_file`.
    """
    location = create_output_dir(docs.sparkSession, folder)
    output_folder = location.for_tasks()
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Batches:
        for file_index, first_batch in enumerate(batches):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}.s8b"
            with output_folder.create(name) as stream:
                counts = _write_token_file(
                    stream, chain([first_batch], batches), encoder.value, ids_per_file
                )
            yield pa.record_batch(
                {"file": [name], "documents": [len(counts)], "n_tokens": [counts.sum()]}
            )

    # The order of duplicate rows is irrelevant, so the source partition id can salt them across range partitions.
    texts = docs.select(
        document_id(), document_text(), F.spark_partition_id().alias("origin")
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    files = map_texts(
        sorted_texts, write_partition, "file string, documents long, n_tokens long"
    )
    manifest = files.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    )
    manifest.write.parquet((location / "_manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    The ids are little-endian 32-bit integers, readable with `numpy.frombuffer(ids, "<u4")`.
    """
    location = Location(spark, str(folder))
    input_folder = location.for_tasks()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with input_folder.open(entry["file"]) as source:
                token_file = TokenFile(source)
                counts = np.diff(token_file.starts)
                for start, end in chunk_spans(counts, _IDS_PER_READ):
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids[start:end],
                            "start": entry["start"] + token_file.starts[start:end],
                            "n_tokens": counts[start:end],
                            "ids": to_binary_array(
                                token_file.read(
                                    token_file.starts[start], token_file.starts[end]
                                ),
                                counts[start:end],
                            ),
                        }
                    )

    manifest = spark.read.parquet((location / "_manifest").literal).select(
        "file", "start"
    )
    files = manifest.repartition(shuffle_partitions(spark))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file, exposing its `doc_ids` and their token offsets in `starts`."""

    def __init__(self, source: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer = source.read_at(trailer_size, max(0, source.size() - trailer_size))
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a token file, or one that was cut off")
        self._source = source
        self._lengths = dict(
            zip(_SECTION_DTYPES, struct.unpack(_TRAILER_FORMAT, trailer))
        )
        section_sizes = [
            self._lengths[name] * np.dtype(dtype).itemsize
            for name, dtype in _SECTION_DTYPES.items()
        ]
        self._places = dict(
            zip(_SECTION_DTYPES, lengths_to_offsets(section_sizes).tolist())
        )
        self._blocks = self._section("blocks").reshape(-1, 3)
        self.starts = self._section("starts")
        doc_ids = pa.array(self._section("doc_ids"))
        self.doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(len(self.starts) - 1 - len(doc_ids), pa.int64())]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets `[start, end)`, fetching and decoding only the blocks that contain them."""
        id_offsets = self._blocks[:, 0]
        first_id, first_word, first_escape = self._blocks[
            np.searchsorted(id_offsets, start, "right") - 1
        ].tolist()
        _, end_word, end_escape = self._blocks[
            np.searchsorted(id_offsets, end)
        ].tolist()
        ids = decode(
            self._section("words", first_word, end_word),
            self._section("escapes", first_escape, end_escape),
        )
        return ids[start - first_id : end - first_id]

    def _section(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        dtype = np.dtype(_SECTION_DTYPES[name])
        count = (self._lengths[name] if end is None else end) - start
        byte_offset = self._places[name] + start * dtype.itemsize
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, byte_offset), dtype
        )


def _write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    limit: int,
) -> np.ndarray:
    """Write batches until the file reaches `limit` ids or the input ends, and return each document's token count."""
    block_sizes = []
    counts = []
    doc_ids = []
    escapes = []
    ids_written = 0
    for batch in batches:
        tokenized = encoder.encode(batch["text"])
        packed = encode(tokenized.ids)
        stream.write(packed.words.tobytes())
        block_sizes.append(packed.sizes)
        escapes.append(packed.escapes)
        counts.append(tokenized.counts)
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        ids_written += len(tokenized.ids)
        if ids_written >= limit:
            break
    block_offsets = np.vstack([[0, 0, 0], *block_sizes]).cumsum(axis=0)
    sections = {
        "blocks": block_offsets.ravel(),
        "starts": lengths_to_offsets(np.concatenate(counts)),
        "doc_ids": np.concatenate(doc_ids),
        "escapes": np.concatenate(escapes),
    }
    for name, values in sections.items():
        stream.write(values.astype(_SECTION_DTYPES[name]).tobytes())
    stream.write(
        struct.pack(
            _TRAILER_FORMAT, block_offsets[-1, 1], *map(len, sections.values()), _MAGIC
        )
    )
    return np.diff(sections["starts"])
