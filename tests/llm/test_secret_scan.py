"""Tests for secret pattern matching, lexing and constant propagation. All credentials are fake."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest

from tests.helpers import arrow_table, multiset, rows
from tests.llm.corpora import make_documents, edge_case_rows, read_stored_rows
from tracklake.llm.queries import leaked_secrets
from tracklake.llm.secret_scan import find_secrets, scan_secrets
from tracklake.sources.tables import table_path

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
ASSIGNMENT_EXAMPLES = [
    'const dbPass = "v9!Lq#27xZ";',
    "export SIGNING_KEY=v9!Lq#27xZ",
    '{"client_secret": "v9!Lq#27xZ"}',
    "auth:\n  passphrase: 'v9!Lq#27xZ'",
    "<privateKey>v9!Lq#27xZ</privateKey>",
    "settings['pwd'] = 'v9!Lq#27xZ'",
    'credentials: str = "v9!Lq#27xZ"',
    "'access_key' => `v9!Lq#27xZ`",
    "run --db-pass=v9!Lq#27xZ now",
    "url = postgres://app:v9!Lq#27xZ@db.invalid/main",
    '<add key="ReportingDatabasePassword" value="v9!Lq#27xZ"/>',
    "<name>store.access.key</name>\n<value>v9!Lq#27xZ</value>",
    "env:\n- name: DB_PASS\n  value: v9!Lq#27xZ",
    '{"name": "DB_PASS", "value": "v9!Lq#27xZ"}',
    'source.setPassword("v9!Lq#27xZ");',
    'builder().with_api_key(\n    "v9!Lq#27xZ")',
    "define('DB_PASS', 'v9!Lq#27xZ');",
    'os.getenv("DB_PASS", "v9!Lq#27xZ")',
    '#define WIFI_PASS "v9!Lq#27xZ"',
    "FROM base\nENV DB_PASS v9!Lq#27xZ",
]


def found(text):
    return [
        (secret.kind, text[secret.value_start : secret.end])
        for secret in find_secrets(text)
    ]


def test_pattern_match_reports_full_span_and_value_offset():
    assert find_secrets("é my Token = 'Qw8-zz.one'") == [("assign", 5, 24, 14, 1.0)]


@pytest.mark.parametrize("text", ASSIGNMENT_EXAMPLES)
def test_detects_literals_in_each_assignment_syntax(text):
    assert found(text) == [("literal", "v9!Lq#27xZ")]


def test_scan_does_not_skip_documents_with_assignments(spark):
    secrets_df = scan_secrets(
        make_documents(spark, enumerate(ASSIGNMENT_EXAMPLES))
    ).selectExpr("doc_id", "inline(secrets)")
    assert rows(secrets_df, "doc_id", "start") == multiset(
        *enumerate(text.index("v9!") for text in ASSIGNMENT_EXAMPLES)
    )


@pytest.mark.parametrize(
    "text",
    [
        'db_pass = (\n    "Qw8#zz-one"\n    "Rt5!yy-two"\n)\n"unused-9#x"',
        'dbPass = "Qw8#zz-one" +\n    "Rt5!yy-two";',
        'dbPass = "Qw8#zz-one"\n    + "Rt5!yy-two";',
        'db_pass = "Qw8#zz-one" \\\n    "Rt5!yy-two"\n"unused-9#x"',
    ],
)
def test_detects_multiline_concatenation(text):
    assert found(text) == [("literal", "Qw8#zz-one"), ("literal", "Rt5!yy-two")]


@pytest.mark.parametrize(
    "text",
    [
        'private_key = """{}"""',
        "const privateKey = `{}`;",
        "private_key: |\n    {}\nport: 5432",
        "settings.yaml: |\n  private_key: >-\n    {}\n  port: 5432",
    ],
)
def test_detects_multiline_literals(text):
    value = "Qw8#zz-one\n    Rt5!yy-two"
    assert found(text.format(value)) == [("literal", value)]


def test_propagates_constants_through_aliases_concatenation_and_interpolation():
    text = 'a = "Qw8#zz-one"\nb = a\nc = "Rt5!yy-two"\nd = "unused-9#x"\njoined = b + c\nauth = f"Bearer {joined}"'
    assert found(text) == [("propagated", "Qw8#zz-one"), ("propagated", "Rt5!yy-two")]
    assert found("X=Qw8#zz-one\nX=Rt5!yy-two\nDB_PASS=${X}") == [
        ("propagated", "Rt5!yy-two")
    ]


@pytest.mark.parametrize(
    "text",
    [
        'title = "v9!Lq#27xZ"',
        'db_pass = "<fill me in>"',
        'db_pass = "********"',
        "db_pass = read_setting(name)",
        "db_pass = $FROM_ELSEWHERE",
        'if pwd == "v9!Lq#27xZ":',
        'password_hint = "v9!Lq#27xZ"',
        'auth = "Please sign in to go on"',
        "The key: patience.",
        'fields("password", "v9!Lq#27xZ")',
        'check_password("v9!Lq#27xZ")',
        "source.setPassword(typed)",
        "- name: COLOUR\n  value: v9!Lq#27xZ",
        "- name: DB_PASS\n  valueFrom: vault",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert found(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "a",
            "a=",
            'a="',
            "a = b + ",
            "pwd:",
            "<a>",
            "-",
            "://a:",
            "a ",
            "a=${",
            "a=b+",
        ),
        *(
            " pwd: |\n",
            'a="""',
            "a=(",
            "a=`",
            "a(",
            'set("a",',
            "name: a ",
            "\nENV ",
            " ",
            "\n",
            "a=('' \"",
        ),
    ],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start = time.process_time()
    find_secrets("=" + piece * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows_and_empty_input(spark):
    counts_df = scan_secrets(make_documents(spark, edge_case_rows())).selectExpr(
        "doc_id", "size(secrets)"
    )
    assert rows(counts_df) == multiset(*((doc_id, 0) for doc_id, _ in edge_case_rows()))
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_report_uses_code_point_offsets_and_includes_all_pattern_matches(
    spark, medium_dir, tmp_path
):
    edge_cases = [
        f"é😀 API_Key : '{'ab12' * 6}' AKIA{'Z' * 16} AKIA{'Z' * 15} {'f' * 23}",
        "token=short secret=token=abcdef ſecret=abcdefgh db_pass = 'v9!Lq#27xZ'",
        None,
    ]
    texts = [*edge_cases, *(row["text"] for row in read_stored_rows(medium_dir))]
    table = arrow_table("doc_id bigint, text string", list(enumerate(texts)))
    pq.write_table(table, table_path(str(tmp_path), "documents"))
    report = leaked_secrets(spark, str(tmp_path)).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        )
        formatted_spans = [span[2] for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[1] == kind for span in spans) for kind in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(
            formatted_spans + ["literal:59:69"] * (row.doc_id == 1)
        )
