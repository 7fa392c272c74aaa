"""Language-agnostic document features for text quality classification."""

import math
import unicodedata
import zlib
from collections import Counter
from functools import cache

import numpy as np

# Character classes by Unicode category: uppercase letters, other letters and marks, numbers,
# punctuation and symbols. The last class matches everything else, such as whitespace.
_CHAR_CLASSES = ("Lu", ("L", "M"), "N", "P", "S", "")

FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capitals",
    "other_letters",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "plain_words",
    "short_words",
    "sentence_ends",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
    "compression",
)


def text_features(text: str) -> list[float]:
    """Compute the `FEATURES` vector. Values are finite, and all but the first three are ratios."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    code_points = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)
    class_ratios = np.bincount(
        _build_char_class_table()[code_points], minlength=len(_CHAR_CLASSES)
    ) / max(len(text), 1)
    alpha_words = list(filter(str.isalpha, words))
    encoded = text.encode()
    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / n_words),
        math.log1p(len(words) / max(len(lines), 1)),
        *class_ratios.tolist(),
        len(alpha_words) / n_words,
        sum(
            count
            for length, count in Counter(map(len, alpha_words)).items()
            if length <= 3
        )
        / n_words,
        text.count(".") / n_words,
        max(word_counts.values(), default=0) / n_words,
        1 - len(word_counts) / n_words,
        1 - (len(set(zip(words, words[1:]))) + 1) / n_words,
        1 - max(len(set(lines)), 1) / max(len(lines), 1),
        min(len(zlib.compress(encoded, 1)) / max(len(encoded), 1), 1.0),
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each BMP code point to its character class. Supplementary planes count as symbols."""
    categories = [unicodedata.category(chr(code)) for code in range(0xFFFF)] + ["So"]
    class_by_category = {
        category: [category.startswith(prefix) for prefix in _CHAR_CLASSES].index(True)
        for category in set(categories)
    }
    return np.array([class_by_category[category] for category in categories], np.uint8)
