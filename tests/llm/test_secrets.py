"""Secrets are found by form and by how badly they tokenize.  All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

from cabwise.llm.secrets import encoding, find_secrets, redact, redacted, secret_spans, vocabulary

from .helpers import documents, prose


def kinds(spark, text):
    return [(k, text[a:b]) for k, a, b in find_secrets(text, encoding(vocabulary(spark)))]


def test_known_forms(spark):
    digest = hashlib.sha1(b"x").hexdigest()
    assert kinds(spark, f'My TOKEN = "{digest}" is') == [("assign", f'TOKEN = "{digest}'), ("hex", digest)]
    assert kinds(spark, "api_key:abcdef apikey: short PassWd='s3cret+/=.x'") == [("assign", "api_key:abcdef"), ("assign", "PassWd='s3cret+/=.x")]
    assert kinds(spark, "secret=token:abcdefg") == [] and kinds(spark, "ſecret=abcdefgh") == []
    key = "AKIA" + "ABCD2345" * 2
    assert kinds(spark, f"é {key}. AKIASHORT") == [("access", key)]


def test_random_strings_but_not_words_digests_or_numbers(spark):
    draw = random.Random(4)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    assert sum(kinds(spark, f"see {k} here") == [("random", k)] for k in keys) >= 198
    plain = ["internationalization_of_measurements", "THE-QUICK-BROWN-FOX-JUMPS-OVER", hashlib.md5(b"x").hexdigest().upper(),
             "123E4567-E89B-12D3-A456-426614174000", "12345678901234567890123", "=" * 40, "/usr/share/dictionary/english"]
    assert all(kinds(spark, f"see {p} here") == [] for p in plain)


def test_random_strings_inside_paths(spark):
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    for path in ("com/api/projects/documents/download/", "home/user/projects/settings/production/credentials/"):
        clean = [redact(t, find_secrets(t, encoding(vocabulary(spark)))) for t in (f"see {path}{k} here" for k in keys)]
        assert sum(t.endswith("[secret] here") for t in clean) >= 198
    access = "AKIA" + "ABCD2345" * 2
    assert kinds(spark, f"see {path}{keys[0]}/{access} here") == [("random", keys[0]), ("access", access)]
    parted = [f"{k[:14]}/{k[14:]}" for k in keys]
    assert sum(kinds(spark, f"see {path}{k} here") == [("random", k)] for k in parted) >= 190
    plain = ["123E4567-E89B-12D3-A456-426614174000", hashlib.md5(b"x").hexdigest().upper(), "2024/01/02/12-30-45-1234567", "a1-b2/summary"]
    assert all(kinds(spark, f"see {path}{p} here") == [] for p in plain)


def test_ordinary_strings_of_short_parts(spark):
    plain = ["ISBN-13-978-0-306-40615-7", "x86_64-pc-linux-gnu-gcc-4-8-5", "kubernetes-v1-28-3-rc1-amd64-k8s",
             "e4-e5-Nf3-Nc6-Bb5-a6-Ba4-Nf6-O-O-Be7-Re1-b5", "eth0/10-0-0-1/up/24h/7d/3-2-1", "f1/f2/f3/g4/h5/k6/l7/m8/n9"]
    assert all(kinds(spark, f"see {p} here") == [] for p in plain)


def test_many_digests_take_time_in_proportion(spark):
    words = encoding(vocabulary(spark))
    line = "x" + hashlib.sha256(b"x").hexdigest() + "/ok\n"

    def seconds(lines):
        start = time.process_time()
        assert len(find_secrets(line * lines, words)) == lines
        return time.process_time() - start

    assert seconds(32_000) < 16 * max(seconds(4_000), 0.05)


def test_base_spans_match_plain_searches(spark):
    """Random text over the characters that the forms are made of; equal to one search for each form."""
    draw, words = random.Random(6), encoding(vocabulary(spark))
    pieces = ["token", "Secret", "api_key", "AKIA", "=", ":", " ", '"', "'", "AB12CD34", "0123abcd", "deadbeef", "/", "-", "_", "é", "\n", "z"]
    forms = [
        ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    some = 0
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randrange(30)))
        plain = [(kind, *m.span()) for kind, form, fits in forms for m in re.finditer(form, text) if fits(m)]
        found = [s for s in find_secrets(text, words) if s[0] != "random"]
        assert found == sorted(plain, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        some += len(plain)
    assert some > 500


def test_redaction_and_odd_rows(spark):
    assert redact("a bcd e", [("x", 2, 4), ("y", 3, 5)], "*") == "a * e"
    texts = [None, "", "clean", "password = hunter2222 end", prose(1, 50_000) + " token=abcdefgh"]
    docs = documents(spark, texts, extra="spans")
    rows = docs.select("doc_id", secret_spans(spark, "text"), redacted(spark, "text")).orderBy("doc_id").collect()
    assert [len(r[1]) for r in rows] == [0, 0, 0, 1, 1]
    assert [r[2] for r in rows[:4]] == [None, "", "clean", "[secret] end"] and rows[4][2].endswith(" [secret]")
    assert docs.limit(0).select(secret_spans(spark, "text")).collect() == []
