"""Words and word n-grams of a text as 64-bit numbers, worked out on its UTF-8 bytes.

Equal words have equal numbers in every task and every run. Memory is a few
dozen bytes for each byte of the one text at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of words made of letters and digits; every non-ASCII character belongs to a word.
LETTERS = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)
#: Bytes of words that only ASCII white space separates.
UNSPACED = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverses = np.cumprod(steps)


def lowered(raw: bytes) -> np.ndarray:
    """The bytes of a UTF-8 text with A-Z in lower case."""
    return _LOWER[np.frombuffer(raw, np.uint8)]


def word_spans(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One number for the bytes of each span, wherever in the text it lies."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _inverses[starts])


def text_blocks(texts: list[str | None], size: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into (first, UTF-8 texts) blocks of about ``size`` bytes.

    Null counts as empty. A text is never cut, so a longer one is a block.
    """
    first, block, held = 0, [], 0
    for row, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if block and held + len(raw) > size:
            yield first, block
            first, block, held = row, [], 0
        block.append(raw)
        held += len(raw)
    if block:
        yield first, block


def block_words(block: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per word of all texts in order, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    data = lowered(b"\n".join(block))
    starts, stops = word_spans(data, is_word)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(raw) + 1 for raw in block]))
    return span_hashes(data, starts, stops), bounds


def word_hashes(text: str | None, is_word: np.ndarray) -> np.ndarray:
    """One number per word of one text."""
    return block_words([(text or "").encode("utf-8", "surrogatepass")], is_word)[0]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One number per run of ``size`` consecutive words; none for fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def sequence_hash(words: np.ndarray) -> np.ndarray:
    """One number for all words in their order, as an array of one."""
    _grow_powers(len(words) + 1)
    return mix((words * _powers[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
