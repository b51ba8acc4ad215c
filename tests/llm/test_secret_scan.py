"""Tests for secret scanning. All credentials are fake and grant no access."""

import re

import pytest
from pyspark.sql.functions import inline, lit

from cohortlens.llm.queries import secret_findings
from cohortlens.llm.secret_scan import find_secrets, mask_secrets, name_score, scan_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    physical_plan,
    read_rows,
    random_concatenations,
    sha256,
    write_tables,
)
from tests.support import collect_records, values

SECRET_VALUE = "Tr0ub4dor!x"

ASSIGNMENTS = [
    'db_password = "{}"',
    "const clientSecret = '{}';",
    "signingKey := `{}`",
    '{{"user": "ann", "passphrase": "{}"}}',
    "settings['SMTP_PASS'] = '{}'",
    'pwd: str = "{}"',
    'let api_key: &str = "{}";',
    "$config = ['db.pwd' => '{}'];",
    "export PGPASSWORD={}",
    "database:\n  pass: {}  # rotate monthly",
    'os.getenv("APP_SECRET", "{}")',
    'connect(host="db", pwd="{}")',
    "tool --user ann --passphrase {} --verbose",
    'curl -H "Authorization: Bearer {}" https://api.example',
    "<credential>{}</credential>",
    'dsn = "Server=db;Pwd={};Timeout=3"',
    "see postgres://ann:{}@db.example/shop",
    'PRIVATE_KEY = """{}"""',
    "It's in Ann's notes: auth_token={}",
    'first = "{}"\nsecond = first\nlogin(pwd=second)',
    'SEED={}\nMASTER_KEY="$SEED"',
    "pwd: ${{shared}}\nshared: {}",
    'part = "{}"\nheaders = {{"Authorization": f"{{part}}"}}',
]

NON_SECRETS = [
    f'greeting = "{SECRET_VALUE}"',
    f'password_hint = "{SECRET_VALUE}"',
    f'public_key = "{SECRET_VALUE}"',
    f'if pwd == "{SECRET_VALUE}": pass',
    f'old = "{SECRET_VALUE}"\nold = read_vault()\npwd = old',
    "pwd = user_input",
    "pwd = getpass2()",
    'pwd = os.environ["DB_PWD_2"]',
    'pwd = "${DB_PWD_2}"',
    'pwd = "changeme123"',
    'pwd = ""',
    'tokenizer = "byte-level-v2"',
    'author = "Ann0nymous"',
    "The key: patience, and a steady hand.",
]


def literals(text):
    return [
        text[span.start : span.end]
        for span in scan_text(text)
        if span.kind == "literal"
    ]


def brute_force_matches(text):
    names = "password|passwd|secret|token|api_?key"
    assignments = re.finditer(
        rf"""({names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A
    )
    matches = [(m.start(), 0, m.end()) for m in assignments if len(m[2]) >= 8]
    for kind, pattern, min_length in [(1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)]:
        matches += [
            (m.start(), kind, m.end())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return [
        f"{['assign', 'access', 'hex'][kind]}:{start}:{end}"
        for start, kind, end in sorted(matches)
    ]


@pytest.mark.parametrize("syntax", ASSIGNMENTS)
def test_detects_literal_assigned_to_sensitive_name(syntax):
    assert literals(syntax.format(SECRET_VALUE)) == [SECRET_VALUE]


@pytest.mark.parametrize("text", NON_SECRETS)
def test_ignores_non_secret_literals(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "text",
    [
        'a = "Tr0"\nb = a + "ub4"\nunused = "zz9"\npwd = b + "dor"',
        'pwd = "Tr0"\npwd += "ub4"\npwd += "dor"',
        'pwd = (\n  "Tr0"\n  "ub4"\n  "dor"\n)',
        "$a = 'Tr0' . 'ub4';\n$pwd = $a . 'dor';",
    ],
)
def test_detects_secret_concatenated_from_short_literals(text):
    assert literals(text) == ["Tr0", "ub4", "dor"]


def test_scores_names_by_sensitivity():
    scores = list(
        map(name_score, ["DB_PASSWORD", "stripeAPIKey", "basic-auth", "key", "monkey"])
    )
    assert scores == [1.0, 0.9, 0.7, 0.5, 0.0]


@pytest.mark.parametrize(
    "unit",
    [
        "pwd = pwd + pwd\n",
        'pwd += "a"\n',
        "a=",
        '\\"',
        "'a\n",
        "<a",
        "://a:",
        "--a ",
        "a:a[",
        "${",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    assert SECRET_VALUE in literals(f'pwd = "{SECRET_VALUE}"\n' + unit * 30_000)


def test_known_formats_match_brute_force(spark, sample, tmp_path):
    parts = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "Q7Z2X9", "0123456789abcdef", "abc/+.", "A"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_concatenations(1, parts, 6_000, 25),
        "é " * 600_000 + "secret=abcd1234",
    ]
    texts += [doc["text"] for doc in read_rows(sample, "documents")]
    records = collect_records(
        secret_findings(spark, write_tables(tmp_path, documents=enumerate(texts)))
    )
    assert len(records) == len(texts)
    for row in records:
        expected = brute_force_matches(texts[row["doc_id"]] or "")
        assert row["base_sha256"] == sha256(",".join(expected))
        assert re.findall("(?:assign|access|hex):[0-9:]+", row["spans"]) == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_masking_preserves_names_and_removes_all_secrets(spark):
    texts = [f'é token = "{"ab12" * 10}" and pwd: {SECRET_VALUE}', "plain", "", None]
    masked_df = mask_secrets(documents(spark, texts))
    assert column_by_id(masked_df, "text") == [
        'é token = "[SECRET]" and pwd: [SECRET]',
        *texts[1:],
    ]
    assert column_by_id(find_secrets(masked_df), "secrets") == [[]] * 4


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    docs = documents(spark, [f"pwd={SECRET_VALUE}"]).withColumn("secrets", lit(1))
    findings_df = find_secrets(docs.union(docs))
    assert "Exchange" not in physical_plan(findings_df)
    assert (
        values(findings_df.select(inline("secrets")), "kind", "start")
        == [("literal", 4)] * 2
    )
    assert collect_records(find_secrets(documents(spark, []))) == []


# The credentials below are fake test data.
@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('#define API_KEY\t"q7Lm2x9Vb4"', ["q7Lm2x9Vb4"]),
        ("FROM base\nENV DB_PASSWORD q7Lm2x9Vb4\nENV PORT 80801234", ["q7Lm2x9Vb4"]),
        ('pool.setPassword("q7Lm2x9Vb4"); pool.setUser("Admin2024")', ["q7Lm2x9Vb4"]),
        ("x = 'q7Lm2x9Vb4'\nclient.with_token(x)", ["q7Lm2x9Vb4"]),
        ('props.setProperty("db.password", "q7Lm2x9Vb4")', ["q7Lm2x9Vb4"]),
        ('vault.get_secret("Prod/Db2024")', []),
        ("env:\n  - name: DB_PASSWORD\n    value: q7Lm2x9Vb4", ["q7Lm2x9Vb4"]),
        ('<add key="MailPassword" value="q7Lm2x9Vb4"/>', ["q7Lm2x9Vb4"]),
        ('{"Name": "API_TOKEN", "Value": "q7Lm2x9Vb4"}', ["q7Lm2x9Vb4"]),
        ("<name>store.secret.key</name>\n<value>q7Lm2x9Vb4</value>", ["q7Lm2x9Vb4"]),
        ('[{"name": "API_TOKEN"}, {"value": "q7Lm2x9Vb4"}]', []),
        ("- name: DB_PASSWORD\n- name: BUILD\n  value: q7Lm2x9Vb4", []),
        ("<link>server=db;pwd=q7Lm2x9Vb4</link>", ["q7Lm2x9Vb4"]),
        ("private_key: |\r\n  q7Lm2x\r\n  9Vb4Zz\r\nport: 1", ["q7Lm2x\r\n  9Vb4Zz"]),
        ("run: >-\n  login --token q7Lm2x9Vb4\n  deploy", ["q7Lm2x9Vb4"]),
    ],
)
def test_detects_secrets_in_directives_setters_records_and_block_scalars(
    text, literals
):
    assert [
        text[s.start : s.end] for s in scan_text(text) if s.kind == "literal"
    ] == literals
