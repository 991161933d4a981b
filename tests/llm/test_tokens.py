"""Test encoding, length histograms and token files against unbatched tokenizer output."""

import json
import math
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import simple8b, word_memo, words
from pricelake.llm.queries import read_corpus_table, stored_token_ids
from pricelake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from pricelake.llm.token_files import TokenFile, read_token_files, write_token_files
from pricelake.llm.tokenizer import WordEncoder, load_encoder, resolve_tokenizer_path
from pricelake.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    spark_hash,
    token_ids,
)
from tests.support import assert_rows, collect_rows

ROWS = [*EDGE_CASE_ROWS, *((1000 - i, generate_text(i, i % 40)) for i in range(200))]
FRAGMENTS = [
    *"aJzÉßÿ×İΣ漢7.,;:!?)\"#$%&*'<|( \t\n\x0b\x1c\x85\xa0",
    *"\N{EM SPACE}\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}",
    *["'s", "'LL", "<|endoftext|>"],
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(word_memo, "_SLOT_BITS", 9)
    rng = random.Random(3)
    encoder = load_encoder(resolve_tokenizer_path(name), end_id=2)
    batches = [
        [text or "" for _, text in EDGE_CASE_ROWS],
        [""],
        ["<|ENDOFTEXT|> Word, word, WORD!!"],
    ]
    batches += [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1000)]
        for _ in range(10)
    ]
    for texts in batches:
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(ids, counts.cumsum()[:-1])
        ]
        assert actual == [[*token_ids(text, name), 2] for text in texts]


def test_word_encoder_is_used_only_when_exact(tokenizer_path, tmp_path):
    assert isinstance(load_encoder(tokenizer_path), WordEncoder)
    tokenizer_config = json.loads(Path(tokenizer_path).read_text())
    tokenizer_config["added_tokens"][0]["content"] = "<two words>"
    (tmp_path / "spanning.json").write_text(json.dumps(tokenizer_config))
    assert not isinstance(load_encoder(str(tmp_path / "spanning.json")), WordEncoder)


def test_histogram_quantiles_and_truncated_totals_match_reference(
    spark, tokenizer_path
):
    lengths = sorted(len(token_ids(text)) for _, text in ROWS)
    histogram = length_histogram(documents(spark, ROWS), tokenizer_path)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length, count):
        tail_lengths = [n for n in lengths if n >= length]
        cumulative_fraction = sum(n <= length for n in lengths) / len(lengths)
        return (
            length,
            count,
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            count_retained_tokens(length),
            cumulative_fraction,
        )

    assert_rows(
        histogram, (build_expected_row(*item) for item in Counter(lengths).items())
    )
    percentiles = [0, 7, 20, 50, 99, 100]
    quantiles = [
        (
            percentile / 100,
            lengths[max(0, math.ceil(percentile * len(lengths) / 100) - 1)],
        )
        for percentile in percentiles
    ]
    assert_rows(
        length_quantiles(histogram, [probability for probability, _ in quantiles]),
        quantiles,
    )
    limits = [0, 1, 33, 2048, 2**40]
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert_rows(truncated_totals(histogram, limits), totals)


@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8))
@settings(deadline=None, database=None)
def test_simple8b_round_trips_runs_of_any_bit_width(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    ).astype("<u4")
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded.words, encoded.escapes).tolist() == ids.tolist()
    end_offsets = encoded.sizes.cumsum(axis=0)
    for (first_id, first_word, first_escape), (end_id, end_word, end_escape) in zip(
        end_offsets - encoded.sizes, end_offsets
    ):
        block = simple8b.decode(
            encoded.words[first_word:end_word], encoded.escapes[first_escape:end_escape]
        )
        assert block.tolist() == ids[first_id:end_id].tolist()


def test_simple8b_packs_maximum_ids_per_word():
    ids = [0] * 240 + [1, 2, 3, 2**15 - 1] + [2**31, 5, simple8b.ESCAPE] + [9]
    encoded = simple8b.encode(np.array(ids, "<u4"))
    assert encoded.words.tolist() == [
        0,
        12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | simple8b.ESCAPE << 40 | 5 << 20 | simple8b.ESCAPE,
        15 << 60 | 9,
    ]
    assert encoded.escapes.tolist() == [2**31, simple8b.ESCAPE]


def expected_stored_rows(rows, end_id):
    sorted_rows = sorted(
        rows, key=lambda row: (nulls_last(row[0]), spark_hash(row[1] or ""))
    )
    token_arrays = [
        np.array([*token_ids(text), end_id], "<u4") for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(doc_tokens), doc_tokens.tobytes())
        for row, offset, doc_tokens in zip(sorted_rows, offsets, token_arrays)
    ]


@pytest.mark.parametrize("end_id", [2, 2**32 - 1])
def test_token_files_store_corpus_sorted_by_doc_id(
    spark, tokenizer_path, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(words, "_CHUNK_BYTES", 500)
    output_dir = tmp_path / "token files [1]"
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            documents(spark, ROWS), output_dir, tokenizer_path, end_id, ids_per_file=500
        )
    expected = expected_stored_rows(ROWS, end_id)
    assert_rows(read_token_files(spark, output_dir), expected)

    files = [
        TokenFile(pa.OSFile(str(path))) for path in sorted(output_dir.glob("*.s8b"))
    ]
    assert len(files) > 8
    assert b"".join(file.read(0, file.starts[-1]) for file in files) == b"".join(
        row[-1] for row in expected
    )
    longest_file = max(files, key=lambda file: file.starts[-1])
    for start, end in [(0, 0), (1023, 1025), (5000, 9000)]:
        assert (
            longest_file.read(start, end).tolist()
            == longest_file.read(0, longest_file.starts[-1])[start:end].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, tokenizer_path, end_id)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_empty_table_produces_no_histogram_or_token_rows(
    spark, tokenizer_path, tmp_path
):
    assert length_histogram(documents(spark, []), tokenizer_path).isEmpty()
    write_token_files(documents(spark, []), tmp_path, tokenizer_path, 2)
    assert read_token_files(spark, tmp_path).isEmpty()


def test_stored_token_ids_query_matches_file_contents(spark, tiny_data):
    expected = expected_stored_rows(
        collect_rows(read_corpus_table(spark, tiny_data).select("doc_id", "text")), 2
    )
    assert_rows(
        stored_token_ids(spark, tiny_data),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tokenizer_path, tmp_path
):
    text = "one row again and again"
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            documents(spark, [(7, text)] * 800, partitions=4),
            tmp_path,
            tokenizer_path,
            end_id=2,
        )
    assert len(list(tmp_path.glob("*.s8b"))) == 4
    ids = np.array([*token_ids(text), 2], "<u4")
    assert_rows(
        read_token_files(spark, tmp_path),
        [(7, n * len(ids), len(ids), ids.tobytes()) for n in range(800)],
    )
