"""Token ranks of a byte-level vocabulary file: one line per token, its bytes in Base64 and its rank."""

from __future__ import annotations

import base64


def token_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
