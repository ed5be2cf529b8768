import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_text
from tests.support.results import collect_rows
from tillhouse.llm.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.plane_files import (
    PlaneLayout,
    PlaneFileReader,
    read_token_planes,
    write_plane_file,
    write_token_planes,
)
from tillhouse.llm.queries import token_plane_files
from tillhouse.llm.token_ids import IdEncoder

VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "7",
    "à",
    " ",
    " ",
    "\x1c",
    "!",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module", params=[VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return IdEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_range_reads_return_written_ids(plane_bits, id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 1000).astype(np.uint32)
    blocks = [
        (np.array([7, 8]), ids[:301], np.array([1, 300])),
        (np.array([9]), ids[301:], np.array([699])),
    ]
    file = io.BytesIO()
    assert write_plane_file(file, blocks, PlaneLayout(77, id_bytes, plane_bits)) == 1000
    reader = PlaneFileReader(file)
    assert (reader.doc_ids.tolist(), reader.offsets.tolist()) == (
        [7, 8, 9],
        [0, 1, 301, 1000],
    )
    for start, stop in [
        (0, 1000),
        (0, 0),
        (76, 78),
        (77, 154),
        (999, 1000),
        (1000, 1000),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_reads_only_required_chunks_and_detects_corruption():
    ids = np.arange(1000, dtype=np.uint32)
    file = io.BytesIO()
    write_plane_file(
        file, [(np.array([1]), ids, np.array([1000]))], PlaneLayout(100, 2, 8)
    )
    # The first chunk is corrupted on purpose.
    reader = PlaneFileReader(io.BytesIO(b"\0" * 40 + file.getvalue()[40:]))
    assert reader.read(500, 503).tolist() == [500, 501, 502]
    with pytest.raises(Exception, match="frame"):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneFileReader(io.BytesIO(file.getvalue()[:-1]))


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, never_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_zipf_text(0, 400_000),
        *(generate_zipf_text(seed, 50) for seed in range(40)),
    ]
    rows = [
        *((20 - i, text) for i, text in enumerate(texts)),
        (99, "b"),
        (99, "a"),
        (99, "a"),
        (None, "no id"),
    ]
    output_dir = tmp_path / "ids with space"
    docs = documents(spark, rows, "ids", "start")
    write_token_planes(
        docs,
        str(output_dir),
        resolve_tokenizer_path(VOCABULARY),
        end_id=0,
        chunk_ids=1000,
        plane_bits=1,
    )
    assert len(list(output_dir.glob("*.planes"))) > 1
    # Simulate a partial file left by a task after executor loss.
    Path(output_dir, "part-000000-lost.planes").write_bytes(b"half a file")
    assert collect_rows(read_token_planes(spark, str(output_dir))) == list(
        expected_rows(rows)
    )


def test_empty_input(spark, target):
    write_token_planes(
        documents(spark, []), target, resolve_tokenizer_path(VOCABULARY), end_id=0
    )
    assert read_token_planes(spark, target).isEmpty()


def test_sample_documents_match_reference_tokenizer(spark, sample_folder):
    expected = expected_rows(
        collect_rows(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    )
    assert collect_rows(token_plane_files(spark, sample_folder)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
