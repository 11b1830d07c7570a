"""Words that weak hashes take for equal stay apart."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from billwise.llm import tokens
from billwise.llm.near_duplicates import near_duplicate_groups


def twins() -> tuple[str, str]:
    """A made-up regular word of 1024 letters and the word with its letters swapped."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_regular_words_are_told_apart(spark):
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(twins())], "doc_id long, text string").coalesce(1)
    vocabulary = tokens.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back = tokens.encode(docs, vocabulary, decoded="back").select("doc_id", F.decode("back", "UTF-8")).collect()
    assert sorted(map(tuple, back)) == list(enumerate(twins()))
    assert {tuple(r)[::2] for r in near_duplicate_groups(docs).collect()} == {(0, 0), (1, 1)}


def test_words_with_one_hash_are_compared():
    data = b"onetwoone4"
    starts, ends = np.array([0, 3, 6, 9]), np.array([3, 6, 9, 10])
    for hashes in ([5, 5, 5, 5], [5, 6, 5, 7], [5, 5, 5, 7]):
        first, number, times = tokens._distinct_words(data, starts, ends, np.array(hashes, np.uint64))
        assert [first[n] for n in number] == [0, 1, 0, 3] and times[number].tolist() == [2, 1, 2, 1]


def test_lower_similarity_links_sets_of_other_sizes(spark):
    words = [f"w{i}" for i in range(104)]  # 100 and 65 shingles, the smaller set within the larger
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:69]))], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicate_groups(docs, similarity=60).collect()} == {1}
    assert {r["component_id"] for r in near_duplicate_groups(docs).collect()} == {1, 2}
