"""Strict JSON parsing with no depth or length limits, for the few payloads Spark's parser rejects.

Python's built-in parser is recursive, so using it would only raise the depth limit, not remove it.
"""

import json
import re
from collections.abc import Iterator

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+( [][{}:,] | true | false | null
        | "(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+"
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)? | \Z )""",
    re.VERBOSE,
)
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_MAX_NAME_LENGTH = 1000
_MAX_INTEGER_LENGTH = 20


def walk(text: str) -> Iterator[tuple[int, str | None, str]]:
    """Yield ``(depth, key, first_token)`` for each value in order; ``key`` is None for non-members.

    Raises ``ValueError`` if the text is not exactly one JSON value or an object has duplicate keys.
    """
    tokens, keys_by_depth = _tokenize(text), []
    token, key = next(tokens), None
    while True:
        if token in ("", ":", ",", "]", "}"):
            raise ValueError("A value is missing")
        yield len(keys_by_depth), key, token
        if is_first := token in "[{":
            keys_by_depth.append(set() if token == "{" else None)
        token = next(tokens)
        while keys_by_depth and token == ("]" if keys_by_depth[-1] is None else "}"):
            keys_by_depth.pop()
            token, is_first = next(tokens), False
        if not keys_by_depth and not token:
            return
        if not keys_by_depth or not is_first and token != ",":
            raise ValueError("Values are not properly separated")
        token = token if is_first else next(tokens)
        key = None
        if (seen_keys := keys_by_depth[-1]) is not None:
            if (
                token[:1] != '"'
                or (key := json.loads(token)) in seen_keys
                or next(tokens) != ":"
            ):
                raise ValueError("A member has no name of its own")
            seen_keys.add(key)
            token = next(tokens)


def members(text: str) -> list[tuple[bytes, str]]:
    """Return the distinct ``(path, JSON type)`` pairs of all values, with paths like ``$.a[].b``."""
    typed_paths, path_stack = set(), []
    for depth, key, token in walk(text):
        segment = "[]" if key is None else f".{key}"
        path_stack[depth:] = [path_stack[depth - 1] + segment if depth else "$"]
        # JSON keys may contain unpaired surrogates, which UTF-8 cannot encode.
        typed_paths.add(
            (
                path_stack[-1].encode(errors="replace"),
                _TYPE_BY_FIRST_CHAR.get(token[0], "number"),
            )
        )
    return list(typed_paths)


def truncate_json(text: str, max_depth: int = 16) -> str | None:
    """Truncate JSON to ``max_depth`` levels so any parser accepts it; return None if it is invalid.

    Strings, 64-bit integers and array lengths are preserved. Other numbers are replaced with 0.5.
    """
    containers = [[]]
    try:
        for depth, key, token in walk(text):
            if depth >= max_depth:
                continue
            is_integer = (
                len(token) <= _MAX_INTEGER_LENGTH and token.lstrip("-").isdigit()
            )
            literal = {"{": "{}", "[": "[]"}.get(token, token)
            value = (
                json.loads(literal)
                if is_integer or token[0] in _TYPE_BY_FIRST_CHAR
                else 0.5
            )
            if key is None:
                containers[depth].append(value)
            elif len(key) <= _MAX_NAME_LENGTH:
                containers[depth][key] = value
            containers[depth + 1 :] = [value]
    except ValueError:
        return None
    return json.dumps(containers[0][0])


def _tokenize(text: str) -> Iterator[str]:
    """Yield the JSON tokens, then empty strings indefinitely once the input is exhausted."""
    position = 0
    while match := _TOKEN_PATTERN.match(text, position):
        yield match[1]
        position = match.end()
    raise ValueError(f"No JSON token at {position}")
