"""Load a byte-level BPE tokenizer from the JSON format of the `tokenizers` library."""

import json
from pathlib import Path

import numpy as np

from stayscope.llm.kernels.arrays import sizes_to_offsets
from stayscope.llm.kernels.bpe import Vocabulary, byte_alphabet, pair_key

# Pre-tokenization patterns for the two supported families: one keeps leading spaces, the other drops all whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NFC = {"type": "NFC"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWER_CASE = {"type": "Lowercase"}
_KEEP_BARE_WORDS = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def _require_supported(supported: bool, reason: str) -> None:
    if not supported:
        raise ValueError(f"This tokenizer is not supported: {reason}")


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _word_pattern(config: dict) -> str:
    *splits, byte_level = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    _require_supported(
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"],
        "it is not plain byte-level",
    )
    normalizers = _steps(config["normalizer"], "normalizers")
    if byte_level.get("use_regex", True):
        _require_supported(
            not splits and not normalizers,
            "it changes or splits texts before the byte-level step",
        )
        return SPACE_PREFIXED_WORD_PATTERN
    _require_supported(splits == [_KEEP_BARE_WORDS], "its pattern for words is unknown")
    _require_supported(
        all(step in (_NFC, _COLLAPSE_WHITESPACE, _LOWER_CASE) for step in normalizers),
        "a normalizer is unknown",
    )
    return BARE_WORD_PATTERN


def _build_merge_table(model: dict) -> np.ndarray:
    """Return the left, right and merged token IDs of each merge, ordered by rank."""
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    # Merging all occurrences of a pair in one pass is exact only if the result is not an input to an earlier merge.
    ranks = np.arange(len(merges))
    token_ranks = np.full(max(ids.values()) + 1, -1)
    np.maximum.at(token_ranks, merges[:, 2], ranks)
    _require_supported(
        (token_ranks[merges[:, :2]] < ranks[:, None]).all(),
        "a merge comes before one that makes its parts",
    )
    return merges


def _token_bytes(vocab: dict[str, int]) -> list[bytes]:
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
    id_to_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return id_to_bytes


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local tokenizer file into arrays that are shipped to tasks.

    Raises ValueError for unsupported settings that would produce different token IDs.
    Truncation, padding and post-processor tokens are not applied.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    _require_supported(model["type"] == "BPE", "its model is not BPE")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require_supported(not model.get(option), f"it sets {option}")
    for option in ("single_word", "lstrip", "rstrip"):
        _require_supported(
            not any(token[option] for token in added_tokens),
            f"an added token sets {option}",
        )
    _require_supported(
        not config["normalizer"]
        or not any(token["normalized"] for token in added_tokens),
        "it normalizes added tokens",
    )
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    _require_supported(
        not any(" " in token for token in special_ids), "an added token holds a space"
    )
    word_pattern = _word_pattern(config)

    merges = _build_merge_table(model)
    suffix = model.get("end_of_word_suffix") or ""
    keys = pair_key(merges[:, 0], merges[:, 1])
    order = np.argsort(keys)
    id_to_bytes = _token_bytes(model["vocab"] | special_ids)
    return Vocabulary(
        # A sentinel larger than every key keeps binary searches in bounds.
        pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(order, 0).astype(np.int32),
        merged_ids=merges[:, 2].copy(),
        byte_ids=np.array([model["vocab"][char] for char in byte_alphabet()], np.int32),
        last_byte_ids=np.array(
            [model["vocab"][char + suffix] for char in byte_alphabet()], np.int32
        ),
        token_bytes=np.frombuffer(b"".join(id_to_bytes), np.uint8),
        token_offsets=sizes_to_offsets(np.array([len(token) for token in id_to_bytes])),
        special_ids=special_ids,
        word_pattern=word_pattern,
        lower_case=_LOWER_CASE in _steps(config["normalizer"], "normalizers"),
        splitter=json.dumps(
            config
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        decodes=(config["decoder"] or {}).get("type") == "ByteLevel",
    )
