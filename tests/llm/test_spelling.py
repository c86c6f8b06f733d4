"""Near words and forms against a comparison of all pairs, on small made-up vocabularies."""

import random
import re
from collections import Counter

import pytest

from epiframe.llm.shared import stored
from epiframe.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


@pytest.mark.parametrize("letters, lengths", [("abé", (4, 9)), ("aabcdefghijklmnopqrstuvwxyzßé", (7, 16))])
def test_near_words_match_all_pairs(spark, letters, lengths):
    pick = random.Random(len(letters))
    words = {"".join(pick.choices(letters, k=pick.randint(*lengths))) for _ in range(250)}
    for w in sorted(words)[:150]:
        i, new = pick.randrange(len(w)), pick.choice(letters)
        words |= {w[:i] + new + w[i:], w[:i] + new + w[i + 1:], w[:i] + w[i + 1:]}
    words = {w for w in words if len(w) >= 4}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    pairs = [(r.word, r.near) for r in found]
    assert len(pairs) == len(set(pairs)) > 100
    assert set(pairs) == {(a, b) for a in words for b in words if near(a, b)}


def test_variants_match_plain_version(spark):
    pick = random.Random(2)
    base = ["".join(pick.choices("abcdeéÀ", k=pick.randint(7, 10))) for _ in range(20)]
    words = [w for k, w in enumerate(base) for _ in range(3 ** (k % 6))]
    for w in base * 4:  # made-up misspellings, some of them misspelt again
        for _ in range(3):
            i = pick.randrange(len(w))
            w = w[:i] + pick.choice(["", "b", "é", w[i] * 2]) + w[i + 1:]
            words += [w] * pick.choice([1, 2, 20])
    words += ["Abcdefgh"] * 2 + ["abcdefgi"] * 250 + ["abcdefgij"] * 2500 + ["Éabcdefg", "éabcdefg"] * 2
    pick.shuffle(words)
    texts = [pick.choice([" ", "\n", "1", "_", "Ā"]).join(words[k:k + 40]) for k in range(0, len(words), 40)]
    texts += [None, "", "word", "x" * 30_000, "x" * 30_000] + ["x" * 20_000 + "y" + "x" * 9_999] * 20 + ["x" * 30_001] * 2
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    around = {w: sorted((-count[v], v) for v in count if near(w, v)) for w in count}
    form = {w: v[0][1] for w, v in around.items() if v and -v[0][0] >= 10 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling_variants(spark.createDataFrame([(1, t, "clash", "") for t in texts], SCHEMA).repartition(3)).collect()
    assert len(form) > 10 and any(form[w] in form for w in form)
    assert {tuple(r) for r in found} == {
        (w, form.get(w), root(w), n, len(around[w]), count.get(form.get(w))) for w, n in count.items()}
    assert len(found) == len(count)


def test_no_words(spark):
    for rows in ([], [(1, "short ones", "", "")]):
        assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_index_is_not_broadcast(spark):
    """The index of a stored table is many times larger than the table, whose size is all that is known of it."""
    words = stored(spark.createDataFrame([("abcdefgh", 20), ("abcdefgi", 2)], "word string, n long"), "words")
    found = near_words(words)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("abcdefgh", 20, "abcdefgi", 2), ("abcdefgi", 2, "abcdefgh", 20)}
