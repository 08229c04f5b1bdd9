"""What a Python worker holds at a time while it judges texts, on made-up words."""

import random
import tracemalloc

import numpy as np

from clinlake.llm.languages import LanguageModel, _grams


def test_scoring_many_texts_takes_little_memory_and_changes_no_score():
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["river", "stone", "garten", "winter"]) for _ in range(300)) for _ in range(400)]
    model = LanguageModel({"en": np.unique(_grams(texts[:20], 4)[0], return_counts=True)})
    model.identify(texts[:1])  # tables that stay are made here
    tracemalloc.start()
    found = model.identify(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15_000_000
    assert found["entropy"].tolist() == [model.identify([text])["entropy"][0] for text in texts]
