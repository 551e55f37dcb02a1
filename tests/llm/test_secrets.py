"""Tests for secret scanning and redaction. All passwords, keys and tokens in this file are fake."""

import hashlib
import re

import pandas as pd

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from thumbcast.llm import queries
from thumbcast.llm.secrets import redact_secrets, scan_secrets

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2

# Maps each input text to the literals the lexer should detect in addition to the regex matches.
LITERAL_CASES = {
    "db_pass = 'made up #1'": ["made up #1"],
    'x = "fake-0001"\ny = x\nself.clientSecret = y': ["fake-0001"],
    'a = "fake"; b = "2024"; PWD = a + b + "!x9"': ["fake", "2024", "!x9"],
    'a = "old-value1"\na = "new-value2"\npassphrase = a': ["new-value2"],
    'T=fake0002\nheaders["Authorization"] = f"Bearer {T}"': ["fake0002"],
    "BASE=fake0003\nexport SIGNING_KEY=${BASE}": ["fake0003"],
    '{"user": "someone1", "credentials": "fake@0004"}': ["fake@0004"],
    "auth:\n  pwd: fake!0005\n  host: example.org": ["fake!0005"],
    'private_key: str = """fake\n0006"""': ["fake\n0006"],
    "<config><password>fake0007</password></config>": ["fake0007"],
    '<add key="DbPassword" value="fake0008"/>': ["fake0008"],
    "define('DB_PASSWORD', 'fake0009'); db.setPassword(\"fake0010\")": [
        "fake0009",
        "fake0010",
    ],
    'link = "Server=x;Uid=me;Pwd=fake0011;"': ["fake0011"],
    "tool --pass=fake0012 -v": ["fake0012"],
    'password = "fake00@and-more"': ["fake00@and-more"],
    "é😀 $secret_word => 'fake\\'0013'": ["fake\\'0013"],
    "db:\n  password:\n    fake!0018\n  host: example0.org": ["fake!0018"],
    "passwords:\r\n- fake0019\r\n- 'fake 0020'\r\nother: plain0021": [
        "fake0019",
        "fake 0020",
    ],
    "tls:\n  private_key: |\n    fake0022\n\n    more0023\n  port: 844300": [
        "fake0022\n\n    more0023"
    ],
    "script: |\n  export PWD='made up 24'\n  run plain0025": ["made up 24"],
    'user, password = "someone26", "fake@0027"': ["fake@0027"],
    'x = 1\n  pwd, user = ("fake@0028", "someone29")': ["fake@0028"],
    'passwords = [\n  "fake@0030",\n  "fake@0031",\n]': ["fake@0030", "fake@0031"],
    'get(url, auth=("me", "fake@0032"))': ["fake@0032"],
    'password = os.getenv("DB2_PASSWORD", "fake@0033")': ["fake@0033"],
    'pwd = os.environ.get("DB2_PASSWORD") or "fake@0034"': ["fake@0034"],
    'users = [{"pwd": "made up 35"}]; link = connect(pwd="made up 36")': [
        "made up 35",
        "made up 36",
    ],
    "The secret:\n  you need 20 years of patience\n": [],
    f'token = "{HEX}"': [],
    'name = "fake0014"; password_file = "/etc/fake0015"; public_key = "fake0016fake0016"': [],
    'pwd = "<your password>"; pwd = "${UNSET}"; pwd = "xxxxxxxx"; pwd = None; pwd = "ab1"': [],
    'pwd = os.environ["DB"]; pwd = read_secret2(); pwd = args.pwd; if pwd == "fake0017": pass': [],
    "The secret: patience, mostly. A mountain pass: beautiful. See https://example.org/a": [],
}


def reference_findings(doc_id, text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m.span()
            for m in re.finditer(pattern, text or "", re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 20
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24
        ],
    }
    spans = sorted(
        ((start, kind, end) for kind in matches for start, end in matches[kind]),
        key=lambda span: span[0],
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def assert_base_findings(result, rows):
    without_literals = [
        (*row[:5], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)))
        for row in result
    ]
    assert to_sorted_tuples(without_literals) == to_sorted_tuples(
        reference_findings(*row[:2]) for row in rows
    )


def test_regex_findings_match_reference_on_full_table(spark, data):
    docs = pd.read_parquet(f"{data}/documents.parquet")
    result = queries.secret_findings(spark, data).collect()
    assert_base_findings(result, zip(docs.doc_id, docs.text))
    assert any(row.spans for row in result) and not any(
        "literal" in row.spans for row in result
    )


def test_regex_findings_match_reference_on_edge_and_boundary_cases(spark, no_docs):
    boundary_cases = [
        f'😀é API_KEY\' :  "{HEX}" {HEX[:-1]} {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} secret={FAKE_ACCESS_KEY}',
        "token=token:abcdefgh passwd=12345 apikey=123456 ſecret=abcdefgh toKen=abcdefgh",
        f"{LONG_TEXT} password=abcdef",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*boundary_cases, *LITERAL_CASES], start=100),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_base_findings(
        queries.secret_findings(spark, {"documents": docs}).collect(), rows
    )
    assert queries.secret_findings(spark, {"documents": no_docs}).isEmpty()


def test_assignment_span_starts_at_keyword_and_only_value_is_redacted(spark):
    docs = documents(
        spark,
        enumerate(
            ['é😀 Token = "abcxyz"', f"{HEX}api_key={HEX}", 'pwd = "token=abcxyz #1"']
        ),
    )
    findings = sorted(queries.secret_findings(spark, {"documents": docs}).collect())
    expected = [
        "assign:3:18",
        "hex:0:25,assign:24:56,hex:32:56",
        "assign:7:19,literal:7:22",
    ]
    assert [row.spans for row in findings] == expected
    assert findings[2].base_sha256 == hashlib.sha256(b"assign:7:19").hexdigest()
    assert (
        redact_secrets(docs).where("doc_id = 0").first().text
        == 'é😀 Token = "[REDACTED]"'
    )


def test_detects_literals_that_flow_into_sensitive_names(spark):
    texts, actual = list(LITERAL_CASES), {}
    for doc_id, spans in scan_secrets(documents(spark, enumerate(texts))).collect():
        actual[texts[doc_id]] = [
            texts[doc_id][span.start : span.end]
            for span in spans
            if span.kind == "literal"
        ]
    assert actual == LITERAL_CASES


def test_scans_adversarial_inputs_in_linear_time(spark):
    doubling_chain = (
        'v0 = "fake0001"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000))
        + "pwd = v20000"
    )
    fragments = [
        "a=",
        'a="',
        "a:",
        "<a>",
        "a.",
        "-",
        'a="""x',
        "token ",
        "a=( ",
        "pwd=x9;",
        "a=$",
        "set(",
    ]
    fragments += ["a=[", "a,", "pwd:\n ", "pwd: |\n", "a=get(b,"]
    texts = [
        doubling_chain,
        *(f"x={fragment * 100_000}" for fragment in fragments),
        "pwd=" + "a.b" * 100_000 + "!9",
    ]
    spans = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    assert [(span.name, span.start, span.end) for span in spans[0]] == [("pwd", 6, 14)]


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark, odd_docs):
    secret_doc = documents(
        spark,
        [(100, f'é token = "{HEX}!x" and {FAKE_ACCESS_KEY}, k = "fake0001"; pwd = k')],
    )
    docs = odd_docs.unionByName(secret_doc, allowMissingColumns=True)
    redacted = redact_secrets(docs)
    redacted_text = redacted.where("doc_id = 100").first().text
    assert (
        redacted_text
        == 'é token = "[REDACTED]" and [REDACTED], k = "[REDACTED]"; pwd = k'
    )
    assert to_sorted_tuples(
        redacted.where("NOT doc_id <=> 100").collect()
    ) == to_sorted_tuples(odd_docs.collect())
    assert scan_secrets(redacted).where("size(spans) > 0").isEmpty()
