"""Words of letters, lower-cased, as UTF-8 bytes."""

from __future__ import annotations

# ASCII characters that are no letters part words; other characters stay.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_words(text: bytes | None) -> list[bytes]:
    if not text:
        return []
    return text.decode("utf-8", "replace").lower().encode().translate(_LETTERS).split()


def has_letter(words: list[bytes]) -> bool:
    """Whether any character of ``words`` is a letter in the Unicode sense."""
    return any(any(map(str.isalpha, word.decode("utf-8", "replace"))) for word in words)
