"""Fields of JSON objects as text that keeps numbers as written.

Spark's JSON functions turn 1.50 into 1.5 and accept text after the object.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence


class _Number(str):
    """A number as it stands in the JSON text."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_text(k)}:{_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def top_fields(text: str | None, names: Sequence[str]) -> list[str | None]:
    """The named top-level fields of a JSON object as text; all None for any other text.

    Half of a surrogate pair is no character and becomes U+FFFD.  Objects nested too
    deeply to be read count as other text.
    """
    try:
        found = json.loads(text or "", parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)
        values = [found.get(name) for name in names] if isinstance(found, dict) else [None] * len(names)
        values = [v if v is None else str(v) if isinstance(v, str) else _text(v) for v in values]
    except (ValueError, RecursionError):
        return [None] * len(names)
    return [v if v is None else re.sub("[\ud800-\udfff]", "\ufffd", v) for v in values]
