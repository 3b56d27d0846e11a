"""Small synthetic corpora with many duplicates, nulls and edge-case texts."""

import os
import random
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

from staylake.llm.tokens import DEFAULT_TOKENIZER
from staylake.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "One",
    "one",
    "Two  words",
    "É é İ ß 漢字 😀\u00a0x \x00 y\u2003  z\u0085 \n w",
    "it's 12  o'clock\r\n\r\n <|endoftext|> ",
    "a" * 3000,
    "la " * 900,
]


def make_df(spark, rows, schema="doc_id long, text string", partitions=3):
    return create_small_df(spark, rows, schema).repartition(partitions)


def make_rows_with_ids(texts):
    """Assign random IDs to texts, then add a null ID, a duplicate ID and a duplicate row."""
    ids = random.Random(1).sample(range(-5, 10 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    return [*rows, (None, texts[-1]), (ids[0], texts[-2]), rows[-3]]


def words(rng, count, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_sentence(rng, num_words=15):
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_prose(rng, num_lines=6):
    return "\n".join(random_sentence(rng) for _ in range(num_lines))


def apply_random_edits(rng, original, num_edits):
    """Return a copy of a word list with random substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def assert_same_rows(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text, name=DEFAULT_TOKENIZER):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
