"""Synthetic secret scan findings: random credentials and similar-looking false positives."""

import string
import uuid
from collections.abc import Sequence
from random import Random

from tastemesh.llm.starter import prose

FINDING_SCHEMA = (
    "path: string, before: string, value: string, after: string, is_secret: boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Published provider key formats as (prefix, suffix alphabet, suffix length).
_KEY_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 44),
]
_SECRET_NAMES = """
    access_token api_key apiKey auth_token aws_secret_access_key client_secret key secret token
""".split()
_PASSWORD_NAMES = "db_password pass passwd password pwd".split()
_DIGEST_NAMES = """
    checksum commit digest etag hash id integrity md5 public_key request_id sha1 sha256 uuid version
""".split()
_OTHER_NAMES = (
    "author class color date file host label mode name note title type url user".split()
)
_NAME_PARTS = """
    account builder cache client config data default event factory frame handler index layout
    manager model parser request service session stream user value widget
""".split()
_PLACEHOLDERS = """
    ${API_TOKEN} $DB_PASSWORD ******** <your-password> %SECRET_KEY% {{secret}} [SECRET] changeme
    config.get(name) example_secret INSERT_TOKEN_HERE os.environ[ password placeholder required
    settings.SECRET_KEY xxxxxxxxxxxxxxxx your-api-key-here YOUR_ACCESS_TOKEN 0000000000000000
""".split()
_PROMPTS = [
    "Enter your password",
    "Mot de passe",
    "Ask for a new one.",
    "Passwort ändern",
]
# PEM and OpenPGP block labels.
_PRIVATE_BLOCKS = [
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
]
_PUBLIC_BLOCKS = ["CERTIFICATE", "PUBLIC KEY", "PGP PUBLIC KEY BLOCK", "PGP SIGNATURE"]
_PRODUCTION_PATHS = [
    ".env",
    "config/production.yaml",
    "deploy/run.sh",
    "app/settings.py",
]
_LOW_RISK_PATHS = [
    "docs/setup.md",
    "tests/test_client.py",
    "package-lock.json",
    "go.sum",
]
_OTHER_PATHS = ["", "", "web", "forum", "src/client.py", "notes.txt"]


def generate_labelled_findings(count: int = 4000, seed: int = 0) -> list[dict]:
    """Generate findings matching `FINDING_SCHEMA`, about 40% of which are secrets."""
    rng, findings = Random(seed), []
    for _ in range(count):
        is_secret = rng.random() < 0.4
        before, value, after = (
            _generate_secret(rng) if is_secret else _generate_false_positive(rng)
        )
        likely_paths = _PRODUCTION_PATHS if is_secret else _LOW_RISK_PATHS
        paths = rng.choices(
            [_OTHER_PATHS, likely_paths, _PRODUCTION_PATHS + _LOW_RISK_PATHS], [6, 1, 3]
        )[0]
        findings.append(
            {
                "path": rng.choice(paths),
                "before": prose.generate_phrase(rng, 0, 4) + rng.choice(" \n") + before,
                "value": value,
                "after": after + rng.choice(" \n") + prose.generate_phrase(rng, 0, 3),
                "is_secret": is_secret,
            }
        )
    return findings


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    prefix, alphabet, length = rng.choice(_KEY_FORMATS)
    api_key = prefix + _random_string(rng, alphabet, length)
    jwt = "eyJ" + ".".join(_random_string(rng, _BASE62, size) for size in (33, 60, 43))
    password = rng.choice(
        [
            _random_string(rng, _BASE62, 1)
            + _random_string(rng, _BASE62 + "!#%&*", rng.randint(7, 19)),
            f"{prose.word(rng).title()}{rng.randrange(1000, 9999)}{rng.choice(['', '!'])}",
            f"{prose.word(rng)}{prose.word(rng)}{rng.randrange(10, 999)}",
        ]
    )
    delimited_password = (
        password + rng.choice(",; ") + _random_string(rng, _BASE62, rng.randint(3, 9))
    )
    name = rng.choice(_PASSWORD_NAMES[1:])
    key_block = _generate_key_block(rng, rng.choice(_PRIVATE_BLOCKS))
    before, value, after = _generate_assignment(rng, _SECRET_NAMES, _digest(rng))
    return rng.choice(
        [
            (f"For example, {before}", value, after),
            _generate_assignment(
                rng, _PASSWORD_NAMES, delimited_password, quotes="\"'"
            ),
            rng.choice(
                [(f"<{name}>", password, f"</{name}>"), (f"--{name} ", password, "")]
            ),
            rng.choice(
                [
                    ("", key_block, ""),
                    ('"private_key": "', key_block.replace("\n", "\\n"), '"'),
                ]
            ),
            *(_generate_assignment(rng, _SECRET_NAMES, _digest(rng)) for _ in range(4)),
            _generate_assignment(
                rng, _SECRET_NAMES, rng.choice([api_key, jwt, _random_uuid(rng)])
            ),
            _generate_assignment(rng, _OTHER_NAMES + ["aws_access_key_id"], api_key),
            *(_generate_assignment(rng, _PASSWORD_NAMES, password) for _ in range(2)),
            ("", api_key, ""),
            ("", rng.choice([api_key, jwt, key_block]), ""),
            (rng.choice(["Bearer ", "token ", "the key is "]), _digest(rng), ""),
            (
                f"https://example.org/v1?n=1&{rng.choice(_SECRET_NAMES)}=",
                _digest(rng),
                "&page=2",
            ),
            (f"postgres://{prose.word(rng)}:", password, "@db.example.org/main"),
        ]
    )


def _generate_false_positive(rng: Random) -> tuple[str, str, str]:
    parts = rng.sample(_NAME_PARTS, rng.randint(3, 5))
    name = rng.choice(
        [
            "".join(map(str.title, parts)),
            *(separator.join(parts) for separator in "_-/"),
        ]
    )
    name += rng.choice(["", "", str(rng.randrange(2030))])
    long_word = "".join(prose.word(rng) for _ in range(rng.randint(4, 6)))
    number = _random_string(rng, string.digits, rng.randint(13, 22))
    prefix, _, length = rng.choice(_KEY_FORMATS)
    benign_values = [
        name,
        long_word[: rng.randint(6, 12)],
        "2024-03-17",
        "#a1b2c3",
        "v1.24.3",
        number,
    ]
    before, value, after = _generate_assignment(rng, _SECRET_NAMES, _digest(rng))
    return rng.choice(
        [
            *(_generate_assignment(rng, _DIGEST_NAMES, _digest(rng)) for _ in range(2)),
            *(
                _generate_assignment(
                    rng, _OTHER_NAMES + _DIGEST_NAMES, rng.choice(benign_values)
                )
                for _ in range(2)
            ),
            _generate_assignment(
                rng, _SECRET_NAMES + _PASSWORD_NAMES, rng.choice(_PLACEHOLDERS)
            ),
            _generate_assignment(
                rng, _SECRET_NAMES, rng.choice([name, prefix + "X" * length])
            ),
            _generate_assignment(rng, _PASSWORD_NAMES, rng.choice(_PLACEHOLDERS)),
            (
                before,
                value,
                f"{after} # {rng.choice(['dummy', 'example', 'fake'])} value",
            ),
            (
                "",
                rng.choice(
                    [
                        _random_uuid(rng),
                        _random_string(rng, _HEX, rng.choice([32, 40, 64])),
                    ]
                ),
                "",
            ),
            (
                "",
                rng.choice([long_word.upper(), long_word + prose.word(rng).title()]),
                "",
            ),
            ("", name, ""),
            (
                "",
                rng.choice([number, "-".join(number[i : i + 4] for i in (0, 3, 6, 9))]),
                "",
            ),
            (
                "",
                rng.choice(
                    ["-" * length, _generate_key_block(rng, rng.choice(_PUBLIC_BLOCKS))]
                ),
                "",
            ),
            _generate_assignment(
                rng, _PASSWORD_NAMES, rng.choice(_PROMPTS), quotes="\"'"
            ),
            rng.choice([("<key>", name, "</key>"), ("low-key ", benign_values[1], "")]),
            (
                "https://www.example.org/watch?v=",
                _random_string(rng, _BASE62, rng.randint(8, 24)),
                "",
            ),
            ("https://www.example.", f"org/{name}/{_random_string(rng, _HEX, 12)}", ""),
        ]
    )


def _generate_assignment(
    rng: Random,
    names: list[str],
    value: str,
    quotes: Sequence[str] = ('"', '"', "'", ""),
) -> tuple[str, str, str]:
    name = rng.choice(names)
    quote = rng.choice(quotes)
    name = rng.choice([name, name, name.upper(), f'"{name}"'])
    separator = rng.choice([" = ", "=", ": "] * 3 + ["  =  ", ":\t", " => "])
    return name + separator + quote, value, quote


def _digest(rng: Random) -> str:
    alphabet = rng.choice([_HEX, _HEX, _HEX.upper(), _BASE62, _BASE64, _BASE62.upper()])
    return _random_string(rng, alphabet, rng.choice([16, 20, 24, 32, 40, 40, 48, 64]))


def _generate_key_block(rng: Random, label: str) -> str:
    encryption_headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{_random_string(rng, _HEX, 32)}",
        "",
    ]
    headers = rng.choice([[], [], encryption_headers, ["Version: 2.1", ""]])
    lines = (
        _random_string(rng, _BASE64, 64)
        for _ in range(rng.choice([1, 2, 3, 4, 12, 25]))
    )
    return "\n".join(
        [f"-----BEGIN {label}-----", *headers, *lines, f"-----END {label}-----"]
    )


def _random_uuid(rng: Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
