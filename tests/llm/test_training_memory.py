"""Memory that fitting on the driver takes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from flowetl.llm import toxicity


def peak_of_training(documents: int, words: int = 400) -> tuple[int, int]:
    draw = np.random.default_rng(5)
    texts = pa.array([" ".join(map(str, draw.integers(0, 99_999, words))) for _ in range(documents)])
    tracemalloc.start()
    toxicity.train(texts, np.arange(documents) % 2, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak, texts.nbytes


def test_training_keeps_no_ngrams_between_batches():
    toxicity.train(pa.array(["one", "two"] * 10), np.arange(20) % 2, epochs=1)
    (few, few_bytes), (many, many_bytes) = peak_of_training(2_400), peak_of_training(4_800)
    assert many - few < 2 * (many_bytes - few_bytes)
