"""Round-trip tests for token records against the reference tokenizer. The corrupt files are synthetic."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, to_sorted_tuples, prose
from tests.support import session_settings
from thumbcast.llm import queries
from thumbcast.llm import tokenizer as tokenizing
from thumbcast.llm.framing import CorruptRecordError, decode_frames, encode_frame
from thumbcast.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)

TEXT_FRAGMENTS = [
    *"ab1.'é\n\t\r  ",
    "'s",
    "'ll",
    "\xa0",
    "\x85",
    " ",
    "　",
    "日",
    "😀",
    "Ж",
    "\x00",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_full_cache_does_not_change_token_ids(tokenizer, plain_ids):
    encoder = tokenizing._Encoder(tokenizer.definition, cached_words=64)
    shared_prefix_text = " ".join(
        f"{'a' * length}{suffix}"
        for length in range(19, 26)
        for suffix in ("", "b", "\x00", "é" * 9)
    )
    for text in [*map(prose, range(9)), shared_prefix_text, shared_prefix_text]:
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "Two  WORDS\n", prose(1)]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        tokenizing.TokenizerFile.read(path).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_frame_matches_documented_byte_layout():
    def masked_crc(content):
        crc = zlib.crc32(content)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    payload = struct.pack("<qBB2H", 7, 1, 2, 513, 0)
    length = struct.pack("<Q", 14)
    assert encode_frame(7, np.array([513, 0])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    ((doc_id, ids),) = decode_frames(encode_frame(None, np.array([70_000, 1])))
    assert (doc_id, list(ids)) == (None, [70_000, 1])


def test_detects_corruption_and_truncation_at_every_byte():
    frame = encode_frame(3, np.arange(5))
    for offset in range(len(frame)):
        with pytest.raises(CorruptRecordError):
            list(
                decode_frames(
                    frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
                )
            )
    for length in range(1, len(frame)):
        with pytest.raises(CorruptRecordError):
            list(decode_frames(frame[:length]))


def test_edge_case_documents_round_trip(spark, odd_docs, tokenizer, plain_ids, output):
    write_token_records(odd_docs, output, tokenizer, end_id=70_000)
    records = sorted(
        read_token_records(spark, output).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*plain_ids(text), 70_000]) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in records
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in records] == [
        None,
        None,
        -8,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        2**62,
    ]
    assert [row.start for row in records] == list(
        accumulate((len(row.ids) for row in records[:-1]), initial=0)
    )


def test_shards_are_sorted_by_doc_id_and_index_supports_shuffled_reads(
    spark, tokenizer, output
):
    docs = documents(spark, [(i * 37 % 101, prose(i, 30)) for i in range(101)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_records(docs, output, tokenizer, shard_bytes=1000)
    shards = sorted(Path(output, "records").glob("*.rec"))
    assert len(shards) > 8
    assert [
        doc_id for shard in shards for doc_id, _ in decode_frames(shard.read_bytes())
    ] == list(range(101))

    stored = read_token_records(spark, output).collect()
    shuffled, same_seed, other_seed = (
        read_token_records(spark, output, shuffle_seed=seed).collect()
        for seed in (1, 1, 2)
    )
    assert (
        sorted(shuffled) == stored
        and shuffled == same_seed
        and stored != shuffled != other_seed
    )

    entry = read_index(spark, output).where("doc_id = 50").first()
    with open(Path(output, "records", f"{entry.shard:014d}.rec"), "r+b") as shard:
        shard.seek(entry.offset + entry.length - 6)
        shard.write(b"\xff")
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_records(spark, output).collect()


def test_exports_empty_corpus_and_rejects_existing_output_directory(
    spark, no_docs, tokenizer, output
):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, output)
    assert queries.export_token_records(spark, {"documents": no_docs}, output).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(no_docs, output, tokenizer)


def test_full_table_export_matches_reference_tokenizer(spark, data, plain_ids):
    docs = pd.read_parquet(f"{data}/documents.parquet").sort_values("doc_id")
    ids = [np.array([*plain_ids(text), 0], "<u4") for text in docs.text]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(
        map(tuple, queries.export_token_records(spark, data).collect())
    ) == list(expected)
