"""Pre-tokenization for byte-level BPE: splitting texts into words that are encoded independently.

Whether a match of ``SPLIT_PATTERN`` starts at a character depends only on nearby characters.
Boundary detection can therefore be vectorized, and words are slices of the input buffer. A regex
engine would allocate an object for every word, which costs more than encoding it.
"""

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowscope.llm.batches import binary_to_numpy, get_value_lengths, lengths_to_offsets

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BYTES_PER_CHUNK = 2**18

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Where whitespace follows a printable character, the two sides can be split independently.
_SAFE_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~])\s")


def split_words(texts: pa.Array, bytes_per_step: int = BYTES_PER_CHUNK) -> pa.ListArray:
    """Return the ``SPLIT_PATTERN`` matches in each valid UTF-8 text; null or empty texts have none.

    ``bytes_per_step`` controls memory usage, even within a long text, and does not affect results.
    """
    data = binary_to_numpy(texts.fill_null(""))
    text_bounds = lengths_to_offsets(get_value_lengths(texts))
    word_starts = []
    for start, stop in _iter_chunk_bounds(data, text_bounds, bytes_per_step):
        inner_bounds = text_bounds[slice(*np.searchsorted(text_bounds, [start, stop]))]
        local_offsets = _find_word_byte_offsets(
            data[start:stop], np.r_[start, inner_bounds, stop] - start
        )
        word_starts.append((local_offsets + start).astype(np.int32))

    word_bounds = np.concatenate([*word_starts, [len(data)]], dtype=np.int32)
    buffers = map(pa.py_buffer, (word_bounds, data))
    words = pa.StringArray.from_buffers(len(word_bounds) - 1, *buffers)
    list_offsets = np.searchsorted(word_bounds, text_bounds.astype(np.int32))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), words)


def _iter_chunk_bounds(
    data: np.ndarray, text_bounds: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of ``size`` bytes, each extended to the next safe boundary or end of text."""
    start = 0
    while start < len(data):
        min_stop = min(start + size, len(data))
        text_end = int(text_bounds[np.searchsorted(text_bounds, min_stop)])
        boundary = _SAFE_BOUNDARY_PATTERN.search(data, min_stop, text_end)
        stop = boundary.start() if boundary else text_end
        yield start, stop
        start = stop


def _find_word_byte_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in the concatenated texts."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    return char_starts[
        _find_word_char_offsets(code_points, np.searchsorted(char_starts, text_bounds))
    ]


def _find_word_char_offsets(
    code_points: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the starting code point offset of each word in the concatenated texts."""
    char_classes = _build_char_class_table().take(code_points)
    is_start = np.zeros(len(code_points) + 1, bool)
    is_start[text_bounds] = True
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_start[1:-1]
    )

    # Words are runs of one character class. The last whitespace character before a word is split
    # from its run, and becomes that word's prefix if it is an ASCII space.
    is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    remaining_chars = (
        text_bounds[np.searchsorted(text_bounds, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(contraction)]
        for offset, character in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(character)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return np.flatnonzero(is_start[:-1])


@functools.cache
def _build_char_class_table() -> np.ndarray:
    """Map code points to character classes. Only the first four planes have letters or numbers."""
    code_points = np.r_[0:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, is_member in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        char_classes[
            code_points[is_member(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[_WHITE_SPACE] = _SPACE
    return char_classes
