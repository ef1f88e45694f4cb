import os
import shutil
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from strayscope.llm import queries
from strayscope.llm.sequence_files import SequenceLayout, SequenceFile
from strayscope.llm.text import TextBatch
from strayscope.llm.token_dataset import read_token_dataset, write_token_dataset
from strayscope.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.tables import run_sql

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aJIsΣßİ1.,'! \n\t\x0b\x1c\x85\u00a0\u030c\u0301🙂",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def forgetful_encoder(name):
    return Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), memo_words=300
    )


def reference_token_ids(text, name=WORD_LEVEL):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder = forgetful_encoder(name)
    assert encoder.by_word == (name == WORD_LEVEL)
    actual = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert actual.lists().to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_largest_id_does_not_initialize_tokenizer():
    unigram, extended_unigram = (
        Tokenizer(models.Unigram([("a", -1.0), ("b", -2.0)])) for _ in range(2)
    )
    extended_unigram.add_tokens(["<more>"])
    for reference in (
        tokenizer(WORD_LEVEL),
        tokenizer(BYTE_LEVEL),
        unigram,
        extended_unigram,
    ):
        encoder = Encoder(reference.to_str())
        assert encoder.largest_id == max(
            reference.get_vocab().values()
        ) and "tokenizer" not in vars(encoder)


@pytest.mark.parametrize(
    ("end_id", "layout"), [(2, SequenceLayout(16, 3)), (70_000, SequenceLayout())]
)
def test_edge_case_rows_round_trip(spark, tmp_path, set_setting, end_id, layout):
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text("öl", 30_000, 0),
        "# holds ## the end id#",
        *["repeated"] * 40,
        "no id",
    ]
    doc_ids = [*range(-3, 6), *[2**40] * 40, None]
    docs_df = with_conflicting_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    write_token_dataset(
        docs_df, str(tmp_path), tokenizer_file(WORD_LEVEL), end_id, layout=layout
    )
    expected = [[*reference_token_ids(text), end_id] for text in texts]
    offsets = np.cumsum([0, *map(len, expected)])
    actual = collect_sorted_rows(
        read_token_dataset(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == list(zip(offsets, doc_ids, map(len, expected), expected))


def test_random_access_to_sequences_is_zero_copy(spark, tmp_path, set_setting):
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [generate_text("ka", 40, seed) for seed in range(50)]
    docs_df = documents(spark, texts)
    manifest_df = write_token_dataset(
        docs_df,
        str(tmp_path),
        tokenizer_file(BYTE_LEVEL),
        2,
        layout=SequenceLayout(32, 4),
    )
    tokens, n_sequences = [], 0
    for first_sequence, name in collect_sorted_rows(
        manifest_df, "first_sequence", "file"
    ):
        with SequenceFile(str(tmp_path / name)) as file:
            allocated_bytes = pa.total_allocated_bytes()
            reversed_sequences = [file[i] for i in reversed(range(len(file)))]
            assert (
                pa.total_allocated_bytes() <= allocated_bytes
                and first_sequence == n_sequences
            )
            assert {
                (len(ids), ids.dtype.name, ids.flags.owndata)
                for ids, _ in reversed_sequences
            } == {(32, "uint16", False)}
            tokens += [
                token
                for ids, mask in reversed_sequences[::-1]
                for token in ids[mask.to_pylist()]
            ]
            n_sequences += len(list(file))
    assert manifest_df.count() > 1 and tokens == [
        token for text in texts for token in [*reference_token_ids(text, BYTE_LEVEL), 2]
    ]


def test_dataset_is_relocatable_ignores_orphan_files_and_rejects_overwrite(
    spark, tmp_path
):
    docs_df = documents(spark, ["one", "two"])
    output_dir = tmp_path / "first place"
    name = (
        write_token_dataset(docs_df, str(output_dir), tokenizer_file(WORD_LEVEL), 2)
        .first()
        .file
    )
    shutil.copy(output_dir / name, output_dir / "tokens-000000-lost.arrow")
    relocated_dir = shutil.copytree(output_dir, tmp_path / "100% second")
    assert collect_sorted_rows(
        read_token_dataset(spark, str(relocated_dir)), "doc_id", "start"
    ) == [(0, 0), (1, 2)]
    with pytest.raises(FileExistsError):
        write_token_dataset(docs_df, str(output_dir), tokenizer_file(WORD_LEVEL), 2)


def test_empty_input_writes_no_files(spark):
    assert queries.export_tokens(documents(spark, [])).collect() == []


def test_document_checksums_match_reference_tokenizer(spark, small_dir):
    expected, offset = [], 0
    for doc in run_sql(small_dir, "FROM documents ORDER BY doc_id").to_pylist():
        ids = np.array([*reference_token_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.tokenized_documents(spark, small_dir), "*")
        == expected
    )
