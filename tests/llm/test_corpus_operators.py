"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiframe.llm import (line_dedup, mixing, near_duplicates, packing, permutation_index, quality, queries, repeats,
                          secrets, token_counts, training_order)
from epiframe.session import work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component long, start string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPACE = "[^\x20\x09-\x0D]+"


def _texts():
    """Prose from a few hundred invented words, with copies, near copies and odd rows."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choices(words, k=n)).replace(words[0], words[0] + ".\n")
    texts = [prose(pick.randint(5, 200)) for _ in range(60)]
    for base in texts[:12]:
        near = base.split(" ")
        near[len(near) // 2] = "changed"
        texts += [base, " ".join(near), prose(10) + "\n" + base]
    return texts + [None, "", " ", "\n\n", "one", "One", "two words", "aaaa" * 90, "ab " * 120, "é́ Σ ß\x00x" * 30,
                    prose(9_000), "line of eight words that comes back again here\n" * 3]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 9 == 0], ["a", "b", None][i % 3], 0, 5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, none, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # repeated passes spread the smallest id over each component
        for i in sets:
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in sets):
            break
    for limits in ({}, {"bucket_rows": 2, "group_shingles": 100}):  # the second splits groups into blocks
        found = near_duplicates.near_duplicates(docs, width=4, **limits).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeats_match_every_string_compared(docs, none, texts):
    seen, expected = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        expected[i] = (len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(kept).hexdigest())
    for limit in ({}, {"key_segments": 0}, {"key_segments": 2}):  # the others split common keys
        found = repeats.remove_repeats(docs, **limit).drop("spans").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert repeats.remove_repeats(none).count() == 0


def test_a_row_listed_twice_is_no_repeat_and_one_without_id_stays_whole(spark, texts):
    long = texts[0]
    rows = [(1, long), (1, long), (None, long), (2, long)]
    for parts in (1, 4):  # both rows in one task, and apart
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
        assert found == [(0, 0), (1, 0), (1, 0), (2, len(long.encode()))]


def test_repeat_groups_list_all_occurrences():
    found = list(repeats.repeat_groups([b"xabcde", b"yabcdf", b"zabcdf"], [6, 6, 6], 3))
    assert sorted((n, sorted(where)) for n, where in found) == [(4, [(0, 1), (1, 1), (2, 1)]), (5, [(1, 1), (2, 1)])]


def test_packing_round_trip_and_bound(docs, none, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    placed = packing.pack_documents(docs, VOCABULARY, capacity=256, group_rows=40).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in placed:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected = [(k, ids[k:k + 256]) for k in range(0, len(ids), 256)]
        assert [(p.start, p.length, p.ids_crc32) for _, p in sorted(pieces[i].items())] == [
            (k, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in expected]
    for spans in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(spans)], [*sorted(spans), (sum(n for _, n in spans), 0)]))
        assert sum(n for _, n in spans) <= 256
    bound = packing.lower_bound(np.array([r.length for r in placed]), 256)
    assert bound <= len(sequences) <= 1.03 * bound + 1
    assert packing.pack_documents(none, VOCABULARY).count() == 0


def test_token_counts_match_the_tokenizer_and_use_the_cache(spark, docs, none, texts):
    path, cache = VOCABULARY.replace("word_bpe_49k", "byte_bpe_50k"), work_path(spark, "cache")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t in texts.items()}
    for _ in range(2):
        assert {r[0]: tuple(r[1:]) for r in token_counts.token_counts(docs, path, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.token_counts(none, path, work_path(spark, "cache")).count() == 0


def test_text_statistics_match_plain_counts(docs, texts):
    for r in quality.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_outliers_are_rejected_and_prose_is_kept(spark, none):
    pick = random.Random(3)
    rows = [(i, " ".join("".join(pick.choices("abcdefgh", k=5)) + ("$$$" if i % 40 == 0 else "") for _ in range(150)), "en", "a")
            for i in range(400)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 400, 40))
    assert quality.quality_rules(none).count() == 0


def test_tables_are_rejected_and_one_repeated_line_is_not(spark):
    pick = random.Random(4)
    words = lambda n: ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]
    texts = [" ".join(words(pick.randint(60, 200))) for _ in range(400)]
    for i in range(0, 400, 40):
        texts[i] = " | ".join(words(50))
        line = " ".join(words(9))
        texts[i + 1] = "\n".join([line, " ".join(words(60)), line])
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 400, 40))


def test_small_sources_and_languages_are_judged_by_larger_groups(spark):
    pick = random.Random(5)
    groups = [("en", "a")] * 300 + [("en", "rare")] * 20 + [("de", None)] * 20 + [(None, "a")] * 10
    junk = {300, 320, 340}
    rows = [(i, (" | " if i in junk else " ").join("".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.randint(60, 200))),
             *group) for i, group in enumerate(groups)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found if not r.kept} == junk


def test_mixing_repeats_small_sources_within_the_limit(spark, docs, none):
    rows = [(i, "w " * 10, "big" if i >= 20 else None) for i in range(320)]
    read = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), repetitions=3.0).collect()
    times = Counter(r.doc_id for r in read)
    assert {times[i] for i in range(20)} == {3} and {times[i] for i in range(20, 320)} == {1}
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert mixing.mix_sources(none).count() == 0


def test_mixing_weighs_texts_without_spaces_by_their_tokens(spark):
    rows = [(i, "文" * 10 if i < 50 else "w " * 10, "unspaced" if i < 50 else "spaced", 10) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long")
    read = mixing.mix_sources(docs, tokens="n_tokens").collect()
    assert Counter(r.doc_id for r in read) == Counter(range(100)) and {r.n_words for r in read} == {10}


def test_mixing_exponent_meets_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    power = np.array([0.7, 0.2, 0.1]) ** mixing.mixing_exponent(shares, entropy=1.0)
    assert abs(-(power / power.sum() * np.log(power / power.sum())).sum() - 1.0) < 1e-4


def test_secrets_are_found_and_masked(spark, none):
    # Every credential here is made up for the test.
    texts = {1: 'é password = "abcd1234efgh" end', 2: "token: short", 3: "AKIA" + "Q" * 12 + " x " + "0a" * 16, 4: None, 5: "",
             6: "token=secret: abcdefghijk", 7: "Secret:" + "f" * 40}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, spans string")
    found = secrets.scan_secrets(docs, work_path(spark, "ledger"))
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()} == {
        1: [("assign", 2, 26)], 2: [], 3: [("access", 0, 16), ("hex", 19, 51)], 4: [], 5: [], 6: [],
        7: [("assign", 0, 47), ("hex", 7, 47)]}
    masked = {r.doc_id: r.text for r in secrets.redacted(docs, found).collect()}
    assert masked == {**texts, 1: 'é [secret]" end', 3: "[secret] x [secret]", 7: "[secret]"}
    assert secrets.scan_secrets(none, work_path(spark, "ledger")).count() == 0


def test_repeated_lines_keep_their_first_place(spark, none):
    line = "a line of eight words that comes back again"
    rows = [(2, f"x\n{line.upper()}\ny"), (1, f"{line}\nown\n{line}\n"), (3, None), (4, "x\ny\nx")]
    found = line_dedup.drop_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, [tuple(s) for s in r.removed or ()]) for r in found} == {
        1: (f"{line}\nown\n", [(48, 91)]), 2: ("x\ny", [(2, 45)]), 3: (None, []), 4: ("x\ny\nx", [])}
    assert line_dedup.drop_repeated_units(none).count() == 0


def test_the_line_query_removes_long_passages_and_whole_copies(spark, tmp_path):
    text = "Menu\n" + "\n".join(f"made-up line {k} of the text" for k in range(6)) + "\n\nend"
    rows = [(1, text), (2, "menu\nother"), (3, text), (4, " \n \nnew")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text for r in queries.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert found == {1: text, 2: "menu\nother", 3: "", 4: " \n \nnew"}


def test_training_shards_round_trip(spark, docs, none, texts):
    folder = "file://" + work_path(spark, "shards").removeprefix("file:")
    index = training_order.write_training_order(docs, VOCABULARY, folder, key=5, length=64, shard_slots=50).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    tokenizer, found = Tokenizer.from_file(VOCABULARY), defaultdict(dict)
    for r in index:
        with open(f"{folder.removeprefix('file://')}/shard-{r.shard:08d}.bin", "rb") as shard:
            shard.seek(r.byte_offset)
            ids = np.frombuffer(shard.read(128), "<u2")
        assert zlib.crc32(ids[:sum(r.lengths)].tobytes()) == r.ids_crc32
        for doc_id, start, end, n in zip(r.doc_ids, r.starts, np.cumsum(r.lengths), r.lengths):
            found[doc_id][start] = ids[end - n:end].tolist()
    assert sum(sum(r.lengths) < 64 for r in index) <= 3  # one for each partition of the documents
    for i, t in texts.items():
        assert sum((x for _, x in sorted(found[i].items())), []) == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    assert training_order.write_training_order(none, VOCABULARY, folder + "-none").count() == 0


def test_training_shards_query_writes_every_token(spark, data_root):
    index = queries.training_shards(spark, f"{data_root}/sf0.001")
    lengths = index.select(F.explode(F.arrays_zip("doc_ids", "lengths")).alias("p")).groupBy("p.doc_ids").agg(F.sum("p.lengths"))
    packed = queries.packed_sequences(spark, f"{data_root}/sf0.001").groupBy("doc_id").agg(F.sum("length"))
    assert sorted(map(tuple, lengths.collect())) == sorted(map(tuple, packed.collect()))


def test_sequences_of_a_shard_travel_in_compressed_blocks():
    # Made-up ids, most of them small as in real texts.
    ids = np.minimum(np.random.default_rng(3).zipf(1.3, (4000, 256)), 49_000).astype("<u2")
    rows = pa.RecordBatch.from_pydict({"number": range(4000), "total": [4000] * 4000, "ids": [x.tobytes() for x in ids]})
    blocks = pa.Table.from_batches(training_order._shard_blocks(5, 1000)(iter([rows.slice(0, 1500), rows.slice(1500)])))
    assert blocks.column("shard").to_pylist() == [0, 1, 2, 3]
    assert sum(map(len, blocks.column("block").to_pylist())) < 0.75 * ids.nbytes
    found = pa.concat_tables(pa.ipc.open_stream(b).read_all() for b in blocks.column("block").to_pylist())
    assert dict(zip(found.column("slot").to_pylist(), found.column("ids").to_pylist())) == dict(
        zip(training_order.permuted(np.arange(4000), 4000, 5).tolist(), rows.column("ids").to_pylist()))


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_slots_are_a_permutation(total):
    assert sorted(training_order.permuted(np.arange(total), total, 9)) == list(range(total))


@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_neighbours_reach_the_brute_force_recall(spark, spread):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(3000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
               * np.exp(spread * pick.normal(size=(3000, 1)))).astype(np.float32)
    vectors[0] *= 9 / np.linalg.norm(vectors[0])
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [0.0] * 32), (3040, [float("nan")] * 32), (3060, [None] + [1.0] * 31),
             (None, [1.0] * 32), (3080, [1.0] * 31)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=1500, block_rows=70).collect()
    best = defaultdict(dict)
    for r in found:
        best[r.query_id][r.rank] = r.vec_id
    assert set(best) == set(range(0, 3000, 20)) and all(len(b) == 20 for b in best.values())
    hits = 0
    for q, b in best.items():
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores.round(9)))[:20].tolist()) & set(b.values()))
    assert hits >= 0.9 * 20 * len(best)
    assert [best[0][k] for k in range(1, 21)] == list(range(100, 120))
    assert permutation_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert permutation_index.nearest_neighbours(table, F.lit(False)).count() == 0
    few = permutation_index.nearest_neighbours(table.where("vec_id < 3"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(a, b) for a in range(3) for b in range(3) if a != b]


def test_clustered_vectors_are_sought_in_few_shards(spark, monkeypatch):
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(40, 32))
    vectors = centres[np.arange(4000) % 40] + 0.1 * pick.normal(size=(4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    sent = {}

    def noted(df, name):
        sent[name] = kept(df, name)
        return sent[name]

    kept = permutation_index.stored
    monkeypatch.setattr(permutation_index, "stored", noted)
    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0, shard_rows=200).collect()
    best = defaultdict(set)
    for r in found:
        best[r.query_id].add(r.vec_id)
    hits = sum(len(b & set(np.argsort(-np.where(np.arange(4000) == q, -np.inf, vectors @ vectors[q]))[:20].tolist()))
               for q, b in best.items())
    assert len(best) == 80 and hits >= 0.9 * 20 * 80
    assert sent["sent-queries"].count() < 80 * 20 / 2  # of 20 shards
