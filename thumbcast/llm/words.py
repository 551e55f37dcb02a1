"""Word tokenisation for the corpus models. A word is a lowercased run of Unicode letters, digits and marks."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Use the seed of Spark's ``xxhash64`` so that word hashes match those computed in Spark.
_HASH_SEED = 42


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words of the texts in order, and the index of the text that each came from."""
    word_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
    )
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def look_up(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is absent."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each input word's index into them."""
    encoded = words.dictionary_encode()
    hashes = map(
        xxh64_intdigest,
        encoded.dictionary.to_numpy(zero_copy_only=False),
        repeat(_HASH_SEED),
    )
    return (
        np.fromiter(hashes, np.uint64, len(encoded.dictionary)).view(np.int64),
        encoded.indices.to_numpy(),
    )
