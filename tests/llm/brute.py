"""Words as the operators define them, for brute-force versions."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))
