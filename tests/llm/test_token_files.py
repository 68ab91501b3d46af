"""Tests for token files: parity with the reference tokenizer, the seekable format and selective reads."""

import io
import itertools
import json
import struct
import zlib
from functools import cache
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from jobmart.llm import byte_pairs, jobs
from jobmart.llm.seekable import DamagedFileError, TokenFile, TokenFileWriter
from jobmart.llm.token_files import read_token_files, write_token_files
from jobmart.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

TOKENIZER_PATH = vocabulary_path(jobs.BYTE_PAIR_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [*"  \n\n\t\r.,'|1aé😀\x1c\x85  　—", "'s", "'ll", "the", "<|endoftext|>"]


@cache
def encoder():
    return byte_pairs.Encoder(Path(TOKENIZER_PATH).read_bytes())


def ids_of(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def make_token_file(docs, max_token_id=100):
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, max_token_id)
    for doc_id, ids in docs:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


@hypothesis.settings(max_examples=500, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_on_spaces_preserves_token_ids(texts):
    assert encode_texts(encoder(), texts) == list(map(ids_of, texts))


def test_encoder_handles_cache_eviction_and_other_pre_tokenizers(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SLOT_BITS", 4)
    small_cache_encoder = byte_pairs.Encoder(Path(TOKENIZER_PATH).read_bytes())
    for text in (
        f"{generate_text(seed, 40, 60)} {'x' * 23}{seed} {'😀' * 5} {'q1' * 9}"
        for seed in range(9)
    ):
        assert (
            encode_texts(small_cache_encoder, [text])
            == encode_texts(encoder(), [text])
            == [ids_of(text)]
        )
    tokenizer_json = json.dumps(
        json.loads(Path(TOKENIZER_PATH).read_text())
        | {"pre_tokenizer": {"type": "Whitespace"}}
    )
    whitespace_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(
        byte_pairs.Encoder(tokenizer_json.encode()), EDGE_CASE_TEXTS
    ) == [ids_of(text, whitespace_tokenizer) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(("largest_id", "code"), [(65_535, "H"), (65_536, "I")])
def test_standard_zstd_reader_decompresses_raw_token_ids(largest_id, code):
    content = make_token_file(
        [(None, [7]), (-4, [1, largest_id]), (0, [3]), (0, [4])], largest_id
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == struct.pack(f"<5{code}", 7, 1, largest_id, 3, 4)
    assert content.endswith(struct.pack("<IBI", 5, 0x80, 0x8F92EAB1))
    file = TokenFile(io.BytesIO(content))
    assert [file.doc_id(frame) for frame in range(len(file))] == [None, -4, 0, 0]
    assert [list(file.frames_of(doc_id)) for doc_id in (-4, 0, 9)] == [[1], [2, 3], []]


def test_frame_corruption_is_detected_and_isolated():
    # Simulate corruption by flipping one bit in each byte of the first frame in turn.
    content = make_token_file([(1, range(40)), (2, [5, 6])])
    error_messages = set()
    for offset in range(content.index(content[:4], 1)):
        file = TokenFile(
            io.BytesIO(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
        )
        try:
            # A few bits in a frame do not affect decoding, so the read may still succeed.
            assert file.tokens(0).tolist() == list(range(40))
        except DamagedFileError as error:
            error_messages.add(str(error))
        assert file.tokens(1).tolist() == [5, 6]
    assert error_messages == {
        "Frame 0 cannot be decompressed.",
        "Frame 0 does not match its checksum.",
    }
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(DamagedFileError):
            TokenFile(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-3, generate_text(1, 200_000)),
        (40, "twin"),
        (40, "twin"),
        (40, "other"),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "tie")
    assert (
        write_token_files(
            docs_df, str(tmp_path), TOKENIZER_PATH, 2, tokens_per_file=10
        ).count()
        > 8
    )
    actual = collect_tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert sort_rows(row[1:] for row in actual) == sort_rows(
        (n, [*ids_of(text), 2]) for n, text in rows
    )
    assert [row[1] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row[0] for row in actual] == [
        0,
        *itertools.accumulate(len(row[2]) for row in actual[:-1]),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, 2)


def test_reads_only_requested_frames_from_files_in_manifest(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(12)]
    )
    manifest = sorted(
        collect_dicts(
            write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, 2, 250)
        ),
        key=lambda entry: entry["start"],
    )
    # Simulate a corrupt first frame, an empty last file and an orphan file left by a failed task.
    first_path, last_path = (tmp_path / manifest[index]["file"] for index in (0, -1))
    (tmp_path / "tokens-stray.zst").write_bytes(first_path.read_bytes())
    first_path.write_bytes(b"\0" + first_path.read_bytes()[1:])
    last_path.write_bytes(b"")
    actual = collect_tuples(
        read_token_files(spark, str(tmp_path), [5, 1, 1, 99]), "doc_id", "ids"
    )
    assert actual == [
        (doc_id, [*ids_of(generate_text(doc_id, 30)), 2]) for doc_id in (1, 5)
    ]
    with pytest.raises(Exception, match="DamagedFileError"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    expected, start = [], 0
    for doc_id, doc in sorted(sample_docs.items()):
        ids = [*ids_of(doc["text"]), 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert collect_tuples(jobs.store_token_ids(spark, sample_dir)) == expected
