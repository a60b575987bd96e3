"""All credentials in this module are random, synthetic test data."""

import base64
import string
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from tastemesh.llm.forest import Forest
from tastemesh.llm.secret_scan import (
    REDACTED,
    scan_secrets,
    train_starter_scanner,
    train_scanner,
)
from tastemesh.llm.starter.findings import generate_labelled_findings
from tests.helpers import rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    has_no_python_udfs,
    with_conflicting_columns,
)

HEX_TOKEN = "".join(Random(1).choices("0123456789abcdef", k=40))
ALPHANUMERIC_TOKEN = "".join(
    Random(2).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_starter_scanner(spark)


def collect_secrets(scanned_df):
    return [
        [text[c["start"] : c["end"]] for c in candidates if c["is_secret"]]
        for text, candidates in rows(scanned_df, "text", "candidates")
    ]


def test_redacts_secrets_without_false_positives(spark, forest):
    cases = {
        f'é \U0001f600 token = "{HEX_TOKEN}" and commit {HEX_TOKEN} then ghp_{ALPHANUMERIC_TOKEN}.': [
            HEX_TOKEN,
            f"ghp_{ALPHANUMERIC_TOKEN}",
        ],
        f"AKIA{ALPHANUMERIC_TOKEN[:16].upper()}": [
            f"AKIA{ALPHANUMERIC_TOKEN[:16].upper()}"
        ],
        f"postgres://app:{ALPHANUMERIC_TOKEN[:12]}@db.example.org/shop": [
            ALPHANUMERIC_TOKEN[:12]
        ],
        f"https://example.org/feed?user=somebody&api_key={ALPHANUMERIC_TOKEN}&page=1": [
            ALPHANUMERIC_TOKEN
        ],
        f"DB_PASSWORD={ALPHANUMERIC_TOKEN[:14]}\nsha256: {HEX_TOKEN}": [
            ALPHANUMERIC_TOKEN[:14]
        ],
        'api_key = "your-api-key-here" or token: ${API_TOKEN}': [],
        "the AbstractConnectionFactoryBuilder of Donaudampfschifffahrt, note: nothing": [],
        "order 4111111111111111 with id 123e4567-e89b-42d3-a456-426614174000": [],
    }
    scanned_df = scan_secrets(documents(spark, list(cases)), forest, "source")
    assert collect_secrets(scanned_df) == list(cases.values())
    expected_first = (
        f'é \U0001f600 token = "{REDACTED}" and commit {HEX_TOKEN} then {REDACTED}.'
    )
    assert rows(scanned_df, "redacted")[0] == (expected_first,)
    assert has_no_python_udfs(scanned_df) and "Exchange" not in get_physical_plan(
        scanned_df
    )


def test_redacts_secrets_assigned_to_long_variable_names(spark, forest):
    secrets_by_name = {
        "TWILIO_AUTH_TOKEN": HEX_TOKEN[:32],
        "GITHUB_CLIENT_SECRET": HEX_TOKEN,
        "aws_secret_access_key": ALPHANUMERIC_TOKEN,
        "POSTGRES_PASSWORD": ALPHANUMERIC_TOKEN[:14],
        "MYSQL_ROOT_PASSWORD": "Marlina4821!",
    }
    templates = ["{}={}", '{}="{}"', "{} = {}", "{}: {}"]
    cases = [
        (template, name, value)
        for template in templates
        for name, value in secrets_by_name.items()
    ]
    texts = [template.format(name, value) for template, name, value in cases]
    expected = [template.format(name, REDACTED) for template, name, _ in cases]
    scanned_df = scan_secrets(documents(spark, [*texts, "\n".join(texts)]), forest)
    assert [text for (text,) in rows(scanned_df, "redacted")] == [
        *expected,
        "\n".join(expected),
    ]


def test_fully_redacts_keys_and_passwords_in_common_formats(spark, forest):
    body = [base64.b64encode(Random(line).randbytes(48)).decode() for line in range(25)]

    def make_pem_block(kind, *headers):
        return "\n".join(
            [f"-----BEGIN {kind}-----", *headers, *body, f"-----END {kind}-----"]
        )

    templates = [
        "password  =  {}",
        "password:\t{}",
        "'password' => '{}',",
        "<password>{}</password>",
    ]
    cases = [
        (template, "Xk29fLq81z")
        for template in [*templates, "mysql --password {} shop"]
    ] + [
        ('password = "{}"', "Xk29f,Lq81z w7"),
        ('For example, token = "{}"', HEX_TOKEN),
        (
            "{}\n",
            make_pem_block(
                "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "DEK-Info: DES-CBC,3F", ""
            ),
        ),
        ("Mine:\n{}", make_pem_block("PGP PRIVATE KEY BLOCK", "Version: GnuPG v2", "")),
        (
            '{{"private_key": "{}\\n", "n": 1}}',
            make_pem_block("PRIVATE KEY").replace("\n", "\\n"),
        ),
    ]
    clean_texts = [
        make_pem_block("CERTIFICATE"),
        '"password": "Choose a password"',
        "a low-key wedding",
    ]
    texts = [template.format(value) for template, value in cases]
    scanned_df = scan_secrets(documents(spark, texts + clean_texts), forest)
    expected = [template.format(REDACTED) for template, _ in cases] + clean_texts
    assert [text for (text,) in rows(scanned_df, "redacted")] == expected


def test_forest_vote_expression_matches_fitted_tree_predictions(spark):
    rng = Random(3)
    points = [[rng.random() for _ in range(4)] for _ in range(60)]
    input_rows = [
        (point, float(point[0] + point[1] * rng.random() > 0.7)) for point in points
    ]
    train_df = table(spark, "point array<double>, label double", input_rows)
    classifier = RandomForestClassifier(numTrees=3, maxDepth=4, seed=1)
    model = classifier.fit(train_df.withColumn("features", array_to_vector("point")))
    trees = model.trees
    expected = [
        (sum(tree.predict(Vectors.dense(point)) for tree in trees) / 3,)
        for point in points
    ]
    assert rows(train_df, Forest.of(spark, model).votes(train_df.point)) == expected


def test_context_window_spans_other_candidates_on_both_sides(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    findings = [
        (HEX_TOKEN, " ", " ", "", True),
        (HEX_TOKEN, " ", " fake", "", False),
    ] * 20
    forest = train_scanner(table(spark, schema, findings))
    # This padding puts "fake" just inside (near) or just outside (far) the 48-character context window.
    near, far = (
        " é=abcdef b=abcdef c=abcdef d=abcdef".ljust(width) for width in (44, 45)
    )
    texts = [
        f"fake{near}{HEX_TOKEN}",
        f"{HEX_TOKEN}{near}fake",
        f"fake{far}{HEX_TOKEN}",
        f"{HEX_TOKEN}{far}fake",
    ]
    actual = collect_secrets(scan_secrets(documents(spark, texts), forest))
    assert [HEX_TOKEN in secrets for secrets in actual] == [False, False, True, True]


def test_accuracy_on_held_out_findings(spark, forest):
    held_out = generate_labelled_findings(600, seed=9)
    input_rows = [(f["before"] + f["value"] + f["after"], f["path"]) for f in held_out]
    df = table(spark, "text string, path string", input_rows)
    actual = collect_secrets(scan_secrets(df, forest, "path"))
    is_correct = [
        secrets == [f["value"]] * f["is_secret"] for secrets, f in zip(actual, held_out)
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_handles_edge_case_texts_many_secrets_and_empty_input(spark, forest):
    line = f"secret={ALPHANUMERIC_TOKEN}\n"
    df = documents(
        spark, [*EDGE_CASE_TEXTS, line * 2000, line, line], source=lambda _: None
    )
    scanned_df = scan_secrets(
        with_conflicting_columns(df, "candidates", "Redacted"), forest, "source"
    )
    redacted_line = f"secret={REDACTED}\n"
    expected = [*EDGE_CASE_TEXTS, redacted_line * 2000, redacted_line, redacted_line]
    assert [text for (text,) in rows(scanned_df, "redacted")] == expected
    assert rows(scan_secrets(documents(spark, []), forest)) == []


def test_scanner_learns_path_features_from_labelled_findings(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    labels_by_path = {"tests/data.py": False, "deploy/.env": True, None: None}
    findings_df = table(
        spark,
        schema,
        [(HEX_TOKEN, "token=", None, *pair) for pair in labels_by_path.items()] * 20,
    )
    docs_df = table(
        spark,
        "text string, path string",
        [(f"token={HEX_TOKEN}", path) for path in labels_by_path],
    )
    scanned_df = scan_secrets(docs_df, train_scanner(findings_df, trees=5), "path")
    assert collect_secrets(scanned_df)[:2] == [[], [HEX_TOKEN]]
    with pytest.raises(ValueError):
        train_scanner(findings_df.filter("path IS NULL"))
