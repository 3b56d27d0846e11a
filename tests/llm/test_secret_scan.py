"""Secret scans on worked examples. Every credential here is made up for the test."""

import hashlib
import re

import pytest

from staylake.llm import queries
from staylake.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpora import make_df, assert_same_rows

ACCESS = "AKIA" + "MADEUP000000"
HEX = "0123456789abcdef" * 2


def get_detected_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]}", [("access", ACCESS)]),
        ("my_API_KEY:abcdefgh token=abc ſecret abcdefgh", [("assign", "abcdefgh")]),
        ("dbPassword := `made up!42`", [("literal", "made up!42")]),
        ('{"private_key": "m@de\\"Up99"}', [("literal", 'm@de\\"Up99')]),
        ("pwd: str = 'm@deUp99'", [("literal", "m@deUp99")]),
        ("$config['auth'] => 'm@deUp99';", [("literal", "m@deUp99")]),
        ("<db><passphrase>m@deUp99</passphrase></db>", [("literal", "m@deUp99")]),
        ("- name: DB_PASS\n  value: m@deUp99", [("literal", "m@deUp99")]),
        ('link = "Server=db;Pwd=m@deUp99;"', [("literal", "m@deUp99")]),
        (
            'a = "m@de"\nb = a\npwd = b + "Up99"',
            [("propagated", "m@de"), ("literal", "Up99")],
        ),
        ("X=m@deUp99\nexport DB_PWD=${X}\nAUTH=$X", [("propagated", "m@deUp99")]),
        ("pwd=m@deUp99 +1 555 0100", [("literal", "m@deUp99")]),
        ('pwd = "m@deUp99" + suffix', [("literal", "m@deUp99")]),
        (
            "login --pwd=m@deUp99 --pass m@deUp99 --auth --verbose",
            [("literal", "m@deUp99")] * 2,
        ),
        (
            '#define DB_PWD "m@deUp99"\nENV DB_PASS m@deUp99',
            [("literal", "m@deUp99")] * 2,
        ),
        (
            'db.setPassword("m@deUp99"); db.setPassword(typedIn99)',
            [("literal", "m@deUp99")],
        ),
        ('System.setProperty("db.pwd", "m@deUp99")', [("literal", "m@deUp99")]),
        ('pwd = os.environ.get("DB_PWD", "m@deUp99")', [("literal", "m@deUp99")]),
        ('pwd = os.getenv("DB", "m@deUp99")', [("literal", "m@deUp99")]),
        ('const pwd = process.env.DB || "m@deUp99";', [("literal", "m@deUp99")]),
        ("DB=${DB_PWD:-m@deUp99}", [("literal", "m@deUp99")]),
        ("link = db://ann:madeUp99@localhost:5432/shop", [("literal", "madeUp99")]),
        ('ssh_key = """m@de\nUp99"""', [("literal", "m@de\nUp99")]),
        ("ssh_key: |\n  m@de\n  Up99\nport: 22", [("literal", "m@de\n  Up99")]),
        ("base: &shared m@deUp99\npwd: *shared", [("propagated", "m@deUp99")]),
        ('pwd = (\n  "m@de"\n  "Up99"\n)', [("literal", "m@de"), ("literal", "Up99")]),
        ('pwd = "m@de"\npwd += "Up99"', [("propagated", "m@de"), ("literal", "Up99")]),
        (
            "$a = 'm@de'; $pwd = $a . 'Up99';",
            [("propagated", "m@de"), ("literal", "Up99")],
        ),
        ('"pwd": "m@deUp99"\n"title": "Other42"', [("literal", "m@deUp99")]),
        ('rows.select("password", "user_name2")\nhttps://example.org:8080/a@b', []),
        ('a = "m@deUp99"\na = read()\npwd = a', []),
        (
            'title = "m@deUp99"; password_file = "/run/k3ys"; public_key = "m@deUp99"',
            [],
        ),
        ('pwd = os.environ["PWD"]\npwd = settings.database\npwd: ${FROM_VAULT}', []),
        (
            'pwd = "<your password>"\npwd = "xxxxxxxx"\nThe secret: be kind. Key: practice',
            [],
        ),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert get_detected_secrets(text) == expected


def test_scans_long_assignment_chains_in_linear_time():
    assert get_detected_secrets(
        'a = "m@deUp99"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    ) == [("propagated", "m@deUp99")]
    assert (
        get_detected_secrets("x=" * 20_000)
        == get_detected_secrets("x = '" + "z " * 100_000)
        == []
    )


@pytest.mark.parametrize(
    "unit", ['x="""', "x: |\n ", "://:", "a.", "x=(", " ", "--x ", 'get("']
)
def test_scans_unterminated_syntax_in_linear_time(unit):
    assert get_detected_secrets(f"x={unit * 30_000}") == []


@pytest.mark.parametrize(
    "form",
    [
        'CONFIG = """\nprivate_key = "{}"\n"""',
        'config.yaml: |\n  private_key: "{}"\n  port: 22',
        "config.yaml: |\n  ssh_key: |\n    {}\n  port: 22",
        'url = "https://h/p?auth={}"',
        "url=https://h/p?auth={}==&page=2",
        'link = "Server=db;Pwd={};"',
    ],
)
@pytest.mark.parametrize("repeats", [33, 200, 20_000])
def test_nested_value_is_not_truncated(form, repeats):
    secret = "madeUp99" * repeats
    assert get_detected_secrets(form.format(secret)) == [
        ("literal", secret + "==" * ("==" in form))
    ]


def test_long_nested_value_is_propagated():
    secret = "madeUp99" * 200
    assert get_detected_secrets(f'run: |\n  a="{secret}"\n  pwd=${{a}}') == [
        ("propagated", secret)
    ]


@pytest.mark.parametrize("unit", ["pwd=", "pwd=${a}", "pwd: |\n ", "key=pwd:value="])
def test_scans_deeply_nested_secrets_in_linear_time_without_truncation(unit):
    text = f"{unit * 30_000}m@deUp99"
    next_chars = {text[secret.end : secret.end + 1] for secret in find_secrets(text)}
    assert next_chars - {"$"} == {""}


def test_overlapping_secrets_are_redacted_once(spark):
    rows = [(1, f"a token={HEX}zz b"), (2, "Note: nothing"), (3, None), (4, "plain")]
    redacted_df = scan_secrets(make_df(spark, rows, partitions=1), mask="*").select(
        "doc_id", "redacted"
    )
    assert_same_rows(
        redacted_df.collect(), [(1, "a token=* b"), rows[1], (3, ""), rows[3]]
    )


def test_base_pattern_span_covers_full_match(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{HEX}" pwd=m@deUp99'),
        (2, f"{ACCESS}TOKEN=abcdefgh"),
        (3, None),
    ]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = ["assign:2:43,hex:11:43", "access:0:21,assign:16:30", ""]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans]
    expected = [
        (1, 1, 0, 1, digests[0], f"{base_spans[0]},literal:49:57"),
        (2, 1, 1, 0, digests[1], base_spans[1]),
        (3, 0, 0, 0, digests[2], ""),
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).collect(), expected)


def test_sample_corpus_spans_match_base_patterns(spark, sample, sample_texts):
    names = "password|passwd|secret|token|api_?key"
    base_patterns = [
        ("assign", rf"""(?ai)({names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    rows = queries.secret_spans(spark, sample).collect()
    for row in rows:
        spans = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern, group, min_length) in enumerate(base_patterns)
            for match in re.finditer(pattern, sample_texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        names = [name for _, _, name in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(names)
        assert set(names) <= set(row.spans.split(","))
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
