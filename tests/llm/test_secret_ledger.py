"""The ledger of secret scans, and the columns of its query.  Every credential here is made up for the test."""

import hashlib
import random
import re

from epiframe.llm import queries, secrets
from epiframe.session import work_path

SCHEMA = "doc_id long, text string, blob string"


def test_only_new_contents_and_new_rules_are_scanned(spark, monkeypatch):
    path = work_path(spark, "ledger")
    key = "AKIA" + "Z" * 12
    scan = lambda rows: {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan_secrets(
        spark.createDataFrame(rows, SCHEMA), path).collect()}
    entries = lambda: spark.read.schema(secrets.LEDGER).parquet(path).count()
    first = [(1, key, "clash"), (2, "nothing", None), (3, key, None), (4, None, None), (5, "", None)]
    found = [("access", 0, 16)]
    assert scan(first) == {1: found, 2: [], 3: found, 4: [], 5: []}
    assert entries() == 3  # equal texts are one content, and so are null and empty
    assert scan(first) == {1: found, 2: [], 3: found, 4: [], 5: []}
    assert entries() == 3
    assert scan([(9, key, None), (8, "x " + key, None)]) == {9: found, 8: [("access", 2, 18)]}
    assert entries() == 4
    monkeypatch.setattr(secrets, "RULES_VERSION", "another version")
    assert scan(first)[1] == found
    assert entries() == 7


def test_query_columns_match_plain_search(spark, tmp_path):
    pick = random.Random(11)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", '"', "'", " ", "  ", ":", "=", " = ", "\n", "é", "ſ", "K",
             "abcd1234", "a.b-c/d+e=", "short", "AKIA", "Q" * 12, "0f" * 15, "a1", "9" * 32, "\x00", "文"]
    texts = {i: "".join(pick.choices(parts, k=pick.randint(0, 40))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "x " * 200_000 + "token=abcdefgh" + " y" * 200_000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assign = re.compile(r"""((?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD]))|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rows = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        count = [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        r = rows[i]
        assert [r.n_assign, r.n_access, r.n_hex] == count
        assert (r.base_sha256, r.spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert sum(r.n_assign for r in rows.values()) > 50
