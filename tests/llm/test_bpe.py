import hashlib
import json
import random
import string
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayscope.llm import queries
from stayscope.llm.bpe import decode, encode
from stayscope.llm.kernels import bpe
from stayscope.llm.tables import resolve_tokenizer_path
from stayscope.llm.vocabulary import load_vocabulary
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    read_stored_documents,
)

REVERSIBLE = queries.REVERSIBLE_TOKENIZER
PACKING = queries.PACKING_TOKENIZER


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def vocabulary(name: str) -> bpe.Vocabulary:
    return load_vocabulary(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [REVERSIBLE, PACKING])
@pytest.mark.parametrize("step", [50, bpe.BYTES_PER_STEP])
def test_random_text_encoding_matches_reference(monkeypatch, name, step):
    monkeypatch.setattr(bpe, "BYTES_PER_STEP", step)
    fragments = [
        *map(chr, range(0x370)),
        *" " * 200,
        *"\n\t'stdmaaee!!" * 20,
        *"Σς\xa0　 漢字😀́" * 5,
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'ll", "  "] * 12
    rng = random.Random(step)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1000)
    ] + ["a" * 501, "", " ", "a  ", "b"]
    assert_encoding_matches_reference(name, texts)


def assert_encoding_matches_reference(name: str, texts: list[str]) -> None:
    ids, offsets = bpe.Encoder(vocabulary(name)).encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == reference_token_ids(name, text), repr(
            text[:200]
        )


@pytest.mark.parametrize("name", [REVERSIBLE, PACKING])
@pytest.mark.parametrize("stride", [4, 21, bpe.WINDOW_STRIDE])
def test_windowed_merging_matches_reference(monkeypatch, name, stride):
    monkeypatch.setattr(bpe, "LONG_WORD", 5)
    monkeypatch.setattr(bpe, "WINDOW_STRIDE", stride)
    rng = random.Random(stride)
    alphabets = [
        string.ascii_letters,
        "ab",
        "aaaab",
        "0123456789",
        "=-*",
        "漢字語",
        "😀😁",
        ["the", "ing", "a" * 33],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 300)))
        for alphabet in alphabets
        for _ in range(6)
    ]
    repetitive_texts = [
        f"{prefix}{pattern * 700} end"
        for prefix in ("", " ", "x")
        for pattern in ("a", "=", "ha", "abc", "0")
    ]
    assert_encoding_matches_reference(
        name, [*texts, *repetitive_texts, "a<|endoftext|>b", " ".join(texts[:9])]
    )


@pytest.mark.parametrize("name", [REVERSIBLE, PACKING])
def test_long_word_is_merged_in_bounded_steps(monkeypatch, name):
    step_sizes = []
    original_merge_rounds = bpe._merge_rounds

    def spy_merge_rounds(symbols, *args):
        step_sizes.append(len(symbols))
        return original_merge_rounds(symbols, *args)

    monkeypatch.setattr(bpe, "BYTES_PER_STEP", 30_000)
    monkeypatch.setattr(bpe, "_merge_rounds", spy_merge_rounds)
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    assert_encoding_matches_reference(name, [f"before {word} after"])
    assert max(step_sizes) <= 30_000


def test_edge_case_rows_round_trip(spark):
    rows = collect_rows(
        encode(
            create_documents_df(spark, EDGE_CASE_ROWS).withColumnRenamed("lang", "ids"),
            vocabulary(REVERSIBLE),
            True,
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["ids"] == reference_token_ids(REVERSIBLE, row["text"]) and row[
            "decoded"
        ] == (row["text"] or "")
    assert_extra_columns_preserved(rows)


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(400), 50256, 60000], k=size) for size in range(60)]
    df = create_local_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, 64, -1]]], "ids array<int>"
    )
    decoded = [
        row["decoded"] for row in collect_rows(decode(df, vocabulary(REVERSIBLE)))
    ]
    assert decoded == [
        *(
            library(REVERSIBLE).decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
        "",
        "a",
    ]


def test_query_digests_match_reference(spark, generated_data):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.token_round_trip(spark, generated_data))
    }
    for document in read_stored_documents(generated_data):
        ids, row = reference_token_ids(REVERSIBLE, document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(document["text"].encode()).hexdigest()
        )
    assert not rows_by_id


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(REVERSIBLE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        load_vocabulary(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="no byte-level decoder"):
        decode(create_documents_df(spark, []), vocabulary(PACKING))


def test_handles_empty_input(spark):
    assert decode(
        encode(create_documents_df(spark, []), vocabulary(REVERSIBLE)),
        vocabulary(REVERSIBLE),
    ).isEmpty()
