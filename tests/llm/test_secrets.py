"""Secrets: plain patterns against a direct search, assignments through constants, odd rows.

All credentials below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from quire.llm.secrets import SENSITIVE, find_secrets, secret_report, secrets_in


def plain(text):
    text = text or ""
    spans = []
    for m in re.finditer(r"""((?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                         r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            spans.append((m.start(), 0, "assign", m.end()))
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    names = [s[2] for s in spans]
    joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
    return (*(names.count(k) for k in ("assign", "access", "hex")), hashlib.sha256(joined.encode()).hexdigest())


def test_plain_patterns(make_docs):
    rng = random.Random(4)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "APIKEY", "=", ": ", " ", '"', "'", "abc123", "x",
             "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", "K", "K", "toKen", "ſecret"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(25)))) for i in range(3000)]
    rows += [(9000, None), (9001, ""), (9002, "f" * 200_000), (9003, "token=" + "a.b" * 50_000), (9003, "token=abcdef")]
    found = [tuple(r)[:5] for r in secret_report(make_docs(rows)).collect()]
    assert sorted(found) == sorted((i, *plain(t)) for i, t in rows)


def literals(text):
    return [(text[s.start:s.end], s.name) for s in secrets_in(text) if s.kind == "literal"]


def test_assignments_are_followed():
    assert literals('K = "h7Gk29xQ"\nother = "plainvalue"\ndb_pwd = K\n') == [("h7Gk29xQ", "db_pwd")]
    assert literals('a = "h7Gk29xQ"\nb = a\nprivate-key: b') == [("h7Gk29xQ", "private-key")]
    assert literals("{'client credential' : 'zz81kQp0'}") == [("zz81kQp0", "client credential")]
    assert literals('db_pwd = "changeme"; pwd: ${PWD}; pwd = None; color = "h7Gk29xQ"') == []
    assert literals('password = "h7Gk29xQ"') == []  # already a plain match


def test_only_whole_placeholders_are_passed_over():
    real = ["xoxb-2048-77ab", "$2b$12$Qm4vT9sLr8", "X7gQ29fLm", "%7gQ29fLm", "<7gQ29fLm", "{7gQ29fLm", "*7gQ29fLm",
            ".7gQ29fLm", "$7gQ29fLm", "${DB_PWD:-q7Gk29fLm}"]
    for value in real:
        assert literals(f'SLACK_TOKEN_PROD = "{value}"') == [(value, "SLACK_TOKEN_PROD")]
    for value in ["xxxxxxxx", "XXXX-XXXX-XXXX", "********", "${DB_PWD}", "$DB_PWD", "<your-pwd>", "{{db_pwd}}", "{db_pwd}",
                  "%DB_PWD%", "$this->db_pwd", "changeme"]:
        assert literals(f'SLACK_TOKEN_PROD = "{value}"') == []


def test_spans_and_empty_tables(make_docs):
    docs = make_docs([(1, 'é K="h7Gk29xQ" access_key := K'), (2, "nothing here")])
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1]] == [("literal", 5, 13)] and found[2] == []
    assert secret_report(make_docs([])).count() == 0


def test_no_text_with_a_secret_is_left_out(make_docs):
    rng = random.Random(7)
    texts = ['ssl_pass_phrase = "q7Gk29fLm"', 'pass_word: "q7Gk29fLm"', '"pass-phrase" => "q7Gk29fLm"',
             'TO\u212aEN_2 = "q7Gk29fLm"', 'AP\u0130_key2 = "q7Gk29fLm"', '"p w\u00e9d" = "q7Gk29fLm"']
    for word in SENSITIVE:
        for _ in range(20):
            name = "".join(rng.choice([c, c.upper()]) + rng.choice(["", "", "_", "-", ".", "\u6f22"]) for c in word)
            texts.append(f'my_{name}_1 = "q7Gk29fLm"')
    found = {r.doc_id: r.secrets for r in find_secrets(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]] == [tuple(s) for s in secrets_in(text)] != []


def test_expressions_are_no_literals():
    assert literals("my_pwd = compute_hash(user)\ndb_pwd = config.database.main\npwd = previous_value\npwd = rows[key]") == []
    assert literals("db_pwd=hunterhunter\nmy_pwd: q7Gk29fLm\nother_pwd = q7Gk29fLx") == [
        ("hunterhunter", "db_pwd"), ("q7Gk29fLm", "my_pwd"), ("q7Gk29fLx", "other_pwd")]


def test_many_assignments_and_matches_overlap_as_in_a_plain_comparison():
    rng = random.Random(5)
    parts = ['token = "abcdef%d"; ', 'db_pwd = "q7Gk%dfLm"; ', 'secret_pwd: "Zq7Gk%dfL"\n', "AKIAABCDEFGH%d5678901 ", "api_key_pwd=abc%ddefg "]
    text = "".join(rng.choice(parts) % rng.randrange(10**6) for _ in range(6000))
    found = secrets_in(text)
    base = [s for s in found if s.kind != "literal"]
    covered = bytearray(len(text))
    for s in base:
        covered[s.start:s.end] = b"1" * (s.end - s.start)
    added = [s for s in found if s.kind == "literal"]
    assert len(added) > 500 and not any(covered[s.start:s.end].strip(b"\0") for s in added)
