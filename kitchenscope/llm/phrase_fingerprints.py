"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, "Lempel-Ziv Jaccard Distance", 2017).

Parsing a text as a dictionary compressor would yields a set of phrases. Two texts share many
phrases when one would help to compress the other, so the Jaccard similarity of the sets behaves
like a compression distance. A fingerprint is the set's one-permutation MinHash (Li, Owen and
Zhang, 2012), from which that similarity is estimated without the texts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kitchenscope.llm.batches import make_batched_udf, to_valid_utf8
from kitchenscope.llm.text import let

# The high bits of a phrase's hash select its bin. Each bin stores 16 bits of its minimum hash as
# four hex digits, which are all zero only if the bin is empty.
BINS = 128
_EMPTY_BIN = "0000"


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary, where each phrase is the shortest next substring not yet seen."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str) -> str:
    """Return the fingerprint of a text as 512 hex digits."""
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, extract_lz78_phrases(text))), np.uint64
    )
    hashes.sort()
    bins, min_indices = np.unique(hashes // np.uint64(2**64 // BINS), return_index=True)
    minhashes = np.zeros(BINS, ">u2")
    minhashes[bins] = hashes[min_indices] % np.uint64(0xFFFF) + np.uint64(1)
    return minhashes.tobytes().hex()


def add_fingerprint(
    docs: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each row's full text in a single projection.

    Equal texts have equal fingerprints, and a null text is treated as empty. Rows need no id and
    may be duplicated. Other columns pass through, and empty input returns no rows.
    """
    fingerprint_udf = make_batched_udf(lambda: signature, "string")
    return docs.withColumn(output_column, fingerprint_udf(to_valid_utf8(text_column)))


def estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two fingerprints' phrase sets.

    The standard error is at most 0.045. Two empty texts score 1; a null fingerprint returns null.
    """

    def bins_match(left: Column, right: Column) -> Column:
        return F.when((left != _EMPTY_BIN) | (right != _EMPTY_BIN), left == right)

    def compute_match_ratio(matches: Column) -> Column:
        num_matches = F.array_size(F.array_remove(matches, False))
        return F.when(F.array_size(matches) == 0, 1.0).otherwise(
            num_matches / F.array_size(matches)
        )

    bins = (
        F.regexp_extract_all(fingerprint, F.lit("...."), 0)
        for fingerprint in (first, second)
    )
    return let(F.array_compact(F.zip_with(*bins, bins_match)), compute_match_ratio)
