"""Python fallback for extracting fields from valid JSON that exceeds the limits of Spark's parser.

Spark rejects 1,000 levels of nesting, numbers of over 1,000 digits, keys of over 50,000 characters, strings of
over 20 million characters and documents of over 128 MB, even though all are valid JSON. These functions return
the same fields that the Spark expressions produce for all other documents.
"""

import json
import math
import re
from collections.abc import Sequence

MALFORMED = Ellipsis

_MAX_DEPTH = 16
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = re.compile(rf"[ \t\r\n]*+({_STRING}|{_NUMBER}|true|false|null|[][{{}}:,])")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def truncate_nesting(text: str) -> str | None:
    """Empty all containers nested beyond `_MAX_DEPTH`, far deeper than any extracted field. Return None if the text
    is not strict JSON. Unlike Python's parser, this handles arbitrarily deep nesting.
    """
    output_tokens = []
    bracket_stack = []
    expected = "value"
    can_close = False
    position = 0
    while match := _TOKEN.match(text, position):
        token = match[1]
        position = match.end()
        depth = len(bracket_stack)
        if can_close and bracket_stack and token == bracket_stack[-1]:
            bracket_stack.pop()
            expected, depth = ",", depth - 1
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "key" if token == "{" else "value"
        elif expected == "value" and token[0] not in "]}:,":
            expected = ","
        elif expected == "key" and token[0] == '"':
            expected = ":"
        elif token == expected and bracket_stack:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
        else:
            return None
        can_close = expected == "," or token in _CLOSING_BRACKETS
        if depth <= _MAX_DEPTH:
            output_tokens.append(token)
    is_complete = (
        expected == "," and not bracket_stack and not text[position:].strip(" \t\r\n")
    )
    return "".join(output_tokens) if is_complete else None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str) -> object:
    """Parse JSON with all numbers as doubles. Return `MALFORMED` if the text is invalid."""
    try:
        return json.loads(text, parse_int=float, parse_constant=_reject_constant)
    except RecursionError:
        return parse(truncate_nesting(text) or "")
    except ValueError:
        return MALFORMED


def _extract_objects(document: object, key: str) -> list[dict] | None:
    """Return the array under a top-level key with non-objects replaced by empty dicts, or None if there is no array."""
    items = document.get(key) if isinstance(document, dict) else None
    return (
        [item if isinstance(item, dict) else {} for item in items]
        if isinstance(items, list)
        else None
    )


def _finite_float_or_none(value: object) -> float | None:
    is_numeric = isinstance(value, (float, bool)) or (
        isinstance(value, str) and re.fullmatch(_NUMBER, value)
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def envelope_fields(document: object) -> dict:
    if (instances := _extract_objects(document, "instances")) is not None:
        return {"envelope": "ok", "n_instances": len(instances)}
    if document is MALFORMED:
        return {"envelope": "malformed_json"}
    has_key = isinstance(document, dict) and "instances" in document
    return {"envelope": "invalid_instances" if has_key else "invalid_envelope"}


def feature_fields(document: object, names: Sequence[str]) -> dict:
    fields = envelope_fields(document) | {
        "missing_features": [],
        "invalid_features": [],
        "n_bad_instances": 0,
    }
    if (instances := _extract_objects(document, "instances")) is None:
        return fields
    vectors = [
        [_finite_float_or_none(instance.get(name)) for name in names]
        for instance in instances
    ]
    for index, name in enumerate(names):
        if not any(name in instance for instance in instances):
            fields["missing_features"].append(name)
        elif any(vector[index] is None for vector in vectors):
            fields["invalid_features"].append(name)
    return fields | {
        "vectors": vectors,
        "n_bad_instances": sum(None in vector for vector in vectors),
    }


def key_fields(document: object) -> dict:
    # UTF-8 cannot encode a lone surrogate. Replace it with a question mark to match the JVM.
    instances = _extract_objects(document, "instances") or []
    return {
        "instance_keys": [
            [key.encode(errors="replace").decode() for key in instance]
            for instance in instances
        ]
    }


def prediction_fields(document: object, names: Sequence[str]) -> dict:
    entries = _extract_objects(document, "predictions")
    numbers = [
        {name: entry[name] for name in names if isinstance(entry.get(name), float)}
        for entry in entries or ()
    ]
    return {"predictions": entries and numbers}
