"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql.functions import lit

from tastemesh.llm.starter import prose
from tests.helpers import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two joined   words\n",
    "nul\x00 and \U0001f600 and 漢字 and é",
    "x" * 30_000,
    " ".join(f"w{index}" for index in range(30_000)),
]
# Text fragments whose boundaries commonly expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *("the", " unbelievably", "X", "'s", "'", "ll", "42", "½", "...", "_", "!", "<s>"),
    *("é", "e\u0301", "à", "слово", "漢字", "。", "\U0001f600", "\U00013000"),
]


def text(seed, num_words=80):
    """Generate synthetic prose. Texts from different seeds share almost no word 5-grams."""
    return " ".join(prose.words(Random(seed), num_words))


def documents(spark, texts, ids=None, source=lambda index: "web"):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    records = [
        (
            doc_id,
            doc_text,
            "en",
            source(index),
            None if doc_text is None else len(doc_text),
        )
        for index, (doc_id, doc_text) in enumerate(zip(ids, texts, strict=True))
    ]
    return table(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those used by an operator."""
    return df.withColumns({name: lit("clash") for name in names})


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df):
    return not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
