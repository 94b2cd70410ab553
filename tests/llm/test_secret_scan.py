"""Secrets against plain regular expressions. All keys and credentials are made up for the test."""

import hashlib
import random
import re

from heliofeed.llm import queries, secret_scan

PLAIN = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
    "code_host": r"gh[opsu]_[A-Za-z0-9]{36,}",
    "chat": r"xox[abprs]-[A-Za-z0-9-]{10,}",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def test_a_private_key_reaches_to_its_end_line(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIEmadeup+/\nnotakey==\n-----END RSA PRIVATE KEY-----"
    cut = "-----BEGIN PRIVATE KEY-----"
    text = f"é\n{cut}\nMIIEcut\n{key}\nafter\n{key}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.find_secrets(docs).first().spans
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [("private_key", x) for x in (cut, key, key)]


def test_counts_hash_and_places_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(3)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", "'", '"', "\n", "é", "ſ", "K", "AKIA", "AKIAABCDEFGH",
             "0123456789ab", "deadbeef", "ghp_", "xoxb-", "A1B2C3D4E5F6", "abc", "-", "value", "😀"]
    texts = [None, "", "secret=token: abcdefgh", "token=token=abcdefg", "f" * 300_000, "token=" + "Z9" * 100_000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(1500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts):
        spans = sorted((m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(PLAIN.items())
                       for m in re.finditer(pattern, text or "") if len(m[m.re.groups]) >= LEAST.get(kind, 0))
        base = [s for s in spans if s[3] in LEAST]
        joined = [",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found) for found in (base, spans)]
        row = got[doc]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[3] == kind for s in base) for kind in LEAST), text
        assert (row.base_sha256, row.spans) == (hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]), text
