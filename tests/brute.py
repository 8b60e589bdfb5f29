"""Plain-Python statements of the relay's text rules, used as brute-force references."""

from __future__ import annotations

import hashlib

_SHORT = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def json_field(text: str | None, field: str = "value_string") -> str:
    if text is None:
        return '{"%s":null}' % field
    out = []
    for ch in text:
        if ch in _SHORT:
            out.append(_SHORT[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return '{"%s":"%s"}' % (field, "".join(out))


def relayed(value: bytes | None, bounded: bool = False) -> str:
    s = decode(value)
    if s is None:
        return json_field(None)
    return json_field(s[6:106] if bounded else s[6:])


def sha(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def is_utf8(value: bytes) -> bool:
    try:
        bytes(value).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False
