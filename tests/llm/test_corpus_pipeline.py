"""Made-up documents followed through every stage of the corpus pipeline."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component long"


def test_documents_through_all_stages(spark, tmp_path):
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(n))
    texts = {i: prose(pick.randint(60, 160)) for i in range(40)}
    texts[50] = texts[3] + " end"  # a near copy
    texts[51] = "too short"
    texts[52] = "again and again " * 40
    texts[53] = None
    texts[54] = prose(40) + " password=abcd1234efgh " + prose(40)  # a credential made up for the test
    texts[55] = prose(5_000)
    source = lambda i: "small" if i in (0, 1) else None if i == 2 else "large"
    rows = [(i, t, "en", source(i), len(t or ""), 7) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, prose(80), "en", "large", 1, 7)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = set(texts) - {50, 51, 52, 53}
    sound = stages["quality rules"](spark, docs, "").collect()
    assert {r.doc_id for r in sound} == kept | {50}
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r.doc_id for r in packed} == kept

    texts[54] = texts[54].replace("password=abcd1234efgh", "[secret]")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, readings = {}, Counter(r.doc_id for r in packed if r.piece == 0)
    for i in kept:
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            expected[i, piece] = (at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == expected
    assert {readings[i] for i in kept if source(i) == "large"} == {1} and max(readings.values()) == 2
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
