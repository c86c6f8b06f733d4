"""Readings of a source mix against weights worked out in closed form."""

import math
import random
from collections import Counter, defaultdict

import pytest

from epiframe.llm import mixing


@pytest.mark.parametrize("limit", [1.0, 2.5, 100.0])
def test_readings_follow_the_weights(spark, limit):
    """A source is read (largest / own words) ** (1 - exponent) times, to the nearest document."""
    pick = random.Random(6)
    sizes = {i: pick.randint(1, 60) for i in range(900)}
    sources = {i: pick.choice(["a"] * 20 + ["b"] * 6 + ["c", None]) for i in sizes}
    docs = spark.createDataFrame([(i, "w " * n, sources[i], 1.0) for i, n in sizes.items()],
                                 "doc_id long, text string, source string, share double")
    read = mixing.mix_sources(docs, repetitions=limit).collect()
    words = Counter()
    for i, n in sizes.items():
        words[sources[i]] += n
    largest, smallest = max(words.values()), min(words.values())
    flatter = min(1.0, math.log(limit) / math.log(largest / smallest))
    times, total = defaultdict(Counter), Counter()
    for r in read:
        times[r.source][r.doc_id] += 1
        total[r.source] += r.n_words
    for source, n in words.items():
        passes = (largest / n) ** flatter
        assert abs(total[source] - passes * n) <= 31 + 0.001 * n
        counts = [times[source][i] for i in sizes if sources[i] == source]
        assert min(counts) >= math.floor(passes + 1e-4) and max(counts) <= math.ceil(passes - 1e-4)
