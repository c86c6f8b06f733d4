"""Groups of words that differ by one letter, found through rare pairs of letters.

Every word picks two disjoint letter pairs ("pivots") among its rarest ones.  One edit cannot
touch both, so a near word holds one of them, at the same distance from the start or the end of the
word, and then among its own rarest pairs.  Pivots are therefore looked up in an index of the rarest pairs
of all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_WORDS = 500_000
# Letters at the far end of a word, and behind a pair, that help to find it.
FAR, BEHIND = 3, 4


def _count(least_letters: int):
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array([w.encode().lower().decode() for w in found], pa.string()),  # lower-cases A-Z alone
                 pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()
    return run


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[str] = Counter()
    for batch in batches:
        for word in batch.column(0).to_pylist():
            found.update(map(str.__add__, word, word[1:]))
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                     names=["pair", "n"])


def rarest(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int], tuple[int, int]]:
    """First and last places of a word's rarest letter pairs, and its two pivots among them.

    These are the pairs at the three rarest places, of which two are always disjoint.  A pair that
    occurs more often counts where it first stands if all before it is untouched by an edit, and where it
    last stands if all behind it is: there it stands in the near word too.
    """
    pairs = list(map(str.__add__, word, word[1:]))
    third = sorted((frequency[p], p) for p in pairs)[2]
    rare = [p for p in set(pairs) if (frequency[p], p) <= third]
    firsts, lasts = [word.index(p) for p in rare], [word.rindex(p) for p in rare]
    # From left to right: the rarest first pivot that ends before each last place, and the rarest two so far.
    waiting, single, best = sorted(firsts, reverse=True), None, None
    for last in sorted(lasts):
        while waiting and waiting[-1] <= last - 2:
            first = waiting.pop()
            single = min(filter(None, (single, (frequency[pairs[first]], first))))
        if single:
            best = min(filter(None, (best, (single[0] + frequency[pairs[last]], single[1], last))))
    return firsts, lasts, best[1:]


def _one_side(word: str, i: int, shifts: tuple[int, ...]) -> set[str]:
    """Keys of a word of which at most the letters behind the pair at ``i`` are edited.

    The edit spares either the last letters or those right behind the pair.  ``shifts`` are the possible
    differences in length to the word that the keys must match.
    """
    start, keys = i + 2, set()
    for shift in shifts:
        left = len(word) - start + shift - FAR
        if left < 0:
            keys.add(word[:start] + "|")
        else:
            keys.add(f"{word[:start]}|{word[-FAR:]}")
            keys.add(word[:start + min(BEHIND, left)])
    return keys


def _keys(frequency: dict[str, int], of_pivots: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 5_000):
                batch = whole.slice(at, 5_000)
                owners, keys = [], []
                for k, word in enumerate(batch.column(0).to_pylist()):
                    firsts, lasts, (first, second) = rarest(word, frequency)
                    # An edit lies behind the first pivot or before the second; there, the word is read backwards.
                    ahead, back = ([first], [second]) if of_pivots else (firsts, lasts)
                    shifts = (0,) if of_pivots else (-1, 0, 1)
                    found = {">" + key for i in ahead for key in _one_side(word, i, shifts)}
                    found |= {"<" + key for i in back for key in _one_side(word[::-1], len(word) - 2 - i, shifts)}
                    keys += found
                    owners += [k] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(c.take(pa.array(owners, pa.int32()))
                                                                                for c in batch.columns)],
                                                 names=["key", "word", "n"])
    return run


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one edit turns ``a`` into ``b``; the built-in distance takes quadratic time, so long words are
    compared from their first difference on."""
    k = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)), False)
    more = F.length(a) - F.length(b)
    rest = lambda word, skipped: F.substring(word, k + F.when(skipped, 1).otherwise(0), F.length(word))
    return (a != b) & (F.abs(more) <= 1) & F.when(F.length(a) <= 100, F.levenshtein(a, b, 1) == 1).otherwise(
        rest(a, more >= 0) == rest(b, more <= 0))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of distinct ``words`` (word, n) that one inserted, deleted or replaced letter
    tells apart, both ways round.  Words need four letters or more."""
    pairs = words.select("word").mapInArrow(_count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n"))
    # At most 8,100 pairs can be made of the 90 letters.
    frequency = dict(map(tuple, pairs.collect()))
    schema = "key string, word string, n long"
    pivots = words.mapInArrow(_keys(frequency, True), schema)
    index = words.mapInArrow(_keys(frequency, False), schema).toDF("key", "near", "near_n")
    # A word has many keys, so the index outgrows by far the table of words that its size is judged by: it is never broadcast.
    found = pivots.join(index.hint("merge"), (pivots["key"] == index["key"]) & _one_edit(F.col("word"), F.col("near")))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                                      F.col("n").alias("near_n"))))
    return found.select(both.alias("p")).select("p.*").distinct()


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in the texts of ``docs`` (text, ...).

    Words are runs of Latin letters, A-Z in lower case, of at least ``least_letters`` letters and
    ``least_count`` occurrences (``n``) in all.  A word's ``form`` is its most frequent near word (of
    equal ones the first in code-point order), if at least ``dominance`` times as frequent as itself.
    ``root`` is the last of the forms that follow each other.  ``n_near`` counts near words.  A null text has none.
    """
    if least_letters < 4 or dominance < 2:
        raise ValueError("words need four letters or more, and forms must be more frequent than their variants")
    words = stored(docs.select("text").mapInArrow(_count(least_letters), "word string, n long").groupBy("word")
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    ruled = F.when(-F.col("best.less") >= dominance * F.col("n"), F.col("best"))
    best = stored(best.select("word", "n_near", ruled["near"].alias("form"), (-ruled["less"]).alias("form_n")), "near-words")
    # Every pass doubles the steps that a root is away; as forms grow tenfold, few passes suffice.
    roots = best.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(best.hint("merge"), "word", "left").join(roots.drop("moved").hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
