"""Where texts are cut to fit a number of tokens, against the tokenizer library on every prefix."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cardwatch.llm.token_counts import PrefixCounter, token_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")


def made_up_texts() -> list[str]:
    """Invented texts of parts whose tokens change when the text ends within them."""
    parts = ["the", " theory", "  ", "\n\n", " ", "'ll", "'", "<|endoftext|>", "<|end", "é", " 日本", "🙂", "1234", "!?", " unbelievable", "ЖЖ", "\t"]
    rng = np.random.default_rng(11)
    return ["", *("".join(rng.choice(parts, n)) for n in [1, 2, 5] * 20 + [30] * 60)]


def test_longest_prefix_within_a_budget():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    for text in made_up_texts():
        counts = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        for budget in (0, 1, 2, 3, 7, 12, 20, 500):
            assert counter.count_and_fit(text, budget) == (counts[-1], max(i for i, n in enumerate(counts) if n <= budget)), (text, budget)


def test_rows_repeat_and_long_texts_are_cut(spark):
    docs = spark.createDataFrame([(1, "the end " * 50_000, 9), (1, "the end", 9), (1, "the end", 9), (None, None, 9)], "doc_id long, text string, n_tokens long")
    got = token_counts(docs, TOKENIZER, budget=512)
    assert sorted((r.n_tokens, r.n_fitting) for r in got.collect()) == [(0, 0), (2, 7), (2, 7), (100_001, 2047)]
    both = token_counts(docs.where("text = 'the end'"), TOKENIZER, prefixes=True, budget=1).first()
    assert (both.n_tokens, both.prefix_tokens[-1], both.n_fitting) == (2, 2, 3)
    assert token_counts(docs.limit(0), TOKENIZER, budget=512).count() == 0
