"""Detect and redact credentials using only built-in Spark functions.

High-recall regexes find candidates, and a random forest filters out false positives such as
checksums, identifiers, placeholders and long words. Scanning requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tastemesh.llm.forest import Forest
from tastemesh.llm.learning import deterministic_sample
from tastemesh.llm.starter.findings import FINDING_SCHEMA, generate_labelled_findings
from tastemesh.llm.text import (
    nested_literal,
    count_matches,
    let,
    prefix_sums,
    text_of,
    with_struct_fields,
)
from tastemesh.runtime.scratch import materialize

REDACTED = "[SECRET]"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_SEPARATOR = r"(?:=>|[=:])[ \t]{0,16}"
_PASSWORD_NAME = "(?i:password|passphrase|passwd|pass|pwd|secret)"
_SECRET_NAME = f"(?:{_PASSWORD_NAME}|(?i:token|key))"
# Long lookbehinds are expensive, so each is guarded by a short one that rules out ordinary words.
_CANDIDATE_PATTERNS = {
    "key block": r"-----BEGIN [A-Z0-9 ]{3,40}-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]+-----",
    "password in a URL": r"""(?<=\w:)[^\s:/@"']{4,}+(?=@\w)""",
    **{
        f"whole password between {quote}": (
            rf"""(?<={quote})(?<={_PASSWORD_NAME}["']?[ \t]{{0,16}}{_SEPARATOR}{quote})"""
            rf"(?:\\.|[^{quote}\\\n]){{6,}}+(?={quote})"
        )
        for quote in "\"'"
    },
    "element's content": rf"(?<=>)(?<={_SECRET_NAME}>)[^\s<]{{6,}}+",
    "option's value": rf"""(?<=[dsetny] )(?<=-{_SECRET_NAME} )(?!-)[^\s"',;]{{6,}}+""",
    "assigned value": (
        rf"""(?<![\w,.] )(?<={_SEPARATOR}["']?)(?!//|>)(?:(?!&\w{{1,40}}=)[^\s"',;]){{6,}}+"""
    ),
    "long token that isn't a plain word": (
        rf"(?<!{_KEY_CHARACTER})(?![A-Z]?[a-z]++(?!{_KEY_CHARACTER}))"
        rf"{_KEY_CHARACTER}{{16,}}+(?:\.{_KEY_CHARACTER}{{16,}}+){{0,2}}={{0,2}}"
    ),
}
_COMBINED_CANDIDATE_PATTERN = (
    f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS.values())})"
)
_CONTEXT_CHARS = 48
# Candidates are at least four characters long, so this many segments fill the context window.
_CONTEXT_SEGMENTS = _CONTEXT_CHARS // 4

# Words commonly found in identifiers and placeholders.
_DICTIONARY = """
    access account admin api application auth base build cache change class client code config
    connection content context controller create data database default delete description dummy
    element enable env error event example factory false field file find format function get handler
    header here image index input insert instance interface item key length list local main manager
    message method model module name none null number object option output page password path
    placeholder process property provider public query read replace request required resource
    response result sample secret server service session set setting source start state status
    string system table test text the time token true type update user value version view your
""".split()

# Each pattern produces one boolean feature.
_VALUE_PATTERNS = {
    "hexadecimal": "^[0-9a-fA-F]+$",
    "UUID": "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "published key prefix": (
        "^(A[KS]IA[A-Z0-9]{16}$|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_"
        r"|npm_|eyJ[^.]*\.|-----BEGIN [A-Z ]*PRIVATE)"
    ),
    "template or call": r"^[$%<{\[]|[(\[]|[>}\])]$",
    "one character five times": r"(.)\1{4}",
}
_SECRET_WORD = (
    "secret|token|passw|pwd|pass\\b|key|credential|auth(?!or\\b)|bearer|basic"
)
_NON_SECRET_WORD = "sha|md5|hash|commit|checksum|digest|etag|uuid|(\\b|_)id\\b|version|integrity|public"
_BEFORE_PATTERNS = {
    "named as a secret": rf"(?i)({_SECRET_WORD})\w*\W*(is\W+)?$",
    "named as something else": rf"(?i)({_NON_SECRET_WORD})\w*\W*(is\W+)?$",
    "assigned": r"""([=:>]|--[\w-]+ )[ \t]*["']?$""",
    "quoted": r"""["']$""",
    "after a user name": r"://[^\s/]*:$",
    "inside a URL": r"://\S*$",
}
_SAMPLE_WORD = r"(?i)(?<!\bfor )\b(example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_PATH_PATTERNS = {
    "tests or documentation": r"(?i)test|fixture|example|docs?/|\.md$",
    "generated": r"(?i)lock|\.sum$|\.min\.|\.svg$",
    "configuration": r"(?i)\.env|config|settings|credentials|deploy|\.(ya?ml|ini|pem)$",
}


def train_scanner(
    findings: DataFrame,
    max_findings: int = 50_000,
    trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> Forest:
    """Train the random forest on labelled findings.

    Args:
        findings: ``value``, its ``before`` and ``after`` context, the file ``path`` and the
            ``is_secret`` label. Rows without a value or a label are ignored. An error is raised
            if no rows remain.
        max_findings: Maximum number of training rows, sampled by content hash.
        trees: Number of trees.
        max_depth: Maximum depth of each tree.
        seed: Random seed for each tree's row and feature sampling.
    """
    text_cols = ["value", "before", "after", "path"]
    valid_findings = findings.filter("is_secret IS NOT NULL AND value != ''").select(
        *text_cols, "is_secret"
    )
    examples = deterministic_sample(valid_findings, max_findings).select(
        _extract_features(*map(text_of, text_cols)).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    return Forest.grow(materialize(examples), trees, max_depth, seed)


def train_starter_scanner(spark: SparkSession) -> Forest:
    """Train a forest on the synthetic starter set, for when no reviewed findings are available."""
    findings = nested_literal(
        generate_labelled_findings(), f"array<struct<{FINDING_SCHEMA}>>"
    )
    return train_scanner(materialize(spark.range(0, 1, 1, 1).select(inline(findings))))


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Detect and redact secrets in each document's full ``text``.

    Null or empty text has no findings and is returned unchanged. Duplicate rows are preserved,
    empty input gives an empty result, and output columns replace existing ones of the same name.

    Args:
        documents: A DataFrame with a ``text`` column.
        forest: The result of `train_scanner` or `train_starter_scanner`.
        path_col: Optional column holding each document's source path. Its values may be null.
        threshold: Minimum fraction of votes needed to classify a candidate as a secret.

    Returns:
        The documents with ``candidates`` (each with ``start``, ``end``, ``score`` and
        ``is_secret``) and the ``redacted`` text. Neither column exposes a detected secret.
    """
    path = text_of(path_col) if path_col else lit("")

    def classify_candidates(gaps: Column, values: Column) -> Column:
        def score(value: Column, index: Column) -> Column:
            return let(
                _extract_context(gaps, values, index),
                lambda context: forest.votes(
                    _extract_features(value, context.before, context.after, path)
                ),
            )

        return let(
            transform(values, score),
            lambda scores: _build_scan_result(gaps, values, scores, threshold),
        )

    def scan_text(gaps: Column) -> Column:
        values = when(
            size(gaps) > 1,
            regexp_extract_all(text_of(), lit(_COMBINED_CANDIDATE_PATTERN), 0),
        )
        return let(
            values.otherwise(array()),
            lambda matches: classify_candidates(gaps, matches),
        )

    return with_struct_fields(
        documents, let(split(text_of(), _COMBINED_CANDIDATE_PATTERN), scan_text)
    )


def _extract_context(gaps: Column, values: Column, index: Column) -> Column:
    """Return the text ``before`` and ``after`` a candidate, including other candidates.

    The context is concatenated from adjacent segments because Spark locates a string offset by
    scanning from the start, which would take quadratic time on a long text with many candidates.
    """
    width = lit(_CONTEXT_CHARS)

    def prepend(acc: Column, i: Column) -> Column:
        extended = concat_ws("", get(values, i - 1), gaps[i], acc)
        return when(F.length(acc) < width, right(extended, width)).otherwise(acc)

    def append(acc: Column, i: Column) -> Column:
        extended = concat_ws("", acc, gaps[i], get(values, i))
        return when(F.length(acc) < width, left(extended, width)).otherwise(acc)

    before_indices = sequence(index, greatest(index - _CONTEXT_SEGMENTS, lit(0)))
    after_indices = sequence(
        index + 1, least(index + 1 + _CONTEXT_SEGMENTS, size(values))
    )
    return struct(
        aggregate(before_indices, lit(""), prepend).alias("before"),
        aggregate(after_indices, lit(""), append).alias("after"),
    )


def _build_scan_result(
    gaps: Column, values: Column, scores: Column, threshold: float
) -> Column:
    """Build the candidate spans and redacted text from the candidates and the gaps around them."""

    def build_candidates(end_offsets: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            return struct(
                (end_offsets[index + 1] - F.length(value)).alias("start"),
                end_offsets[index + 1].alias("end"),
                scores[index].alias("score"),
                (scores[index] >= threshold).alias("is_secret"),
            )

        return transform(values, build_candidate)

    def redact_segment(value: Column, index: Column) -> Column:
        replacement = when(scores[index] >= threshold, REDACTED).otherwise(value)
        return concat(replacement, gaps[index + 1])

    segment_lengths = transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    redacted = concat(gaps[0], array_join(transform(values, redact_segment), ""))
    return struct(
        let(prefix_sums(segment_lengths), build_candidates).alias("candidates"),
        when(col("text").isNotNull(), redacted).alias("redacted"),
    )


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = F.length(value)
    before, after = right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))
    dictionary_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    dictionary_chars = length - F.length(
        regexp_replace(lower(value), dictionary_pattern, "")
    )
    class_changes = count_matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") - 1
    syllables = count_matches(value, "(?i)[b-df-hj-np-tv-z][aeiou]")
    class_counts = [
        count_matches(value, char_class)
        for char_class in ("[0-9]", "[a-z]", "[A-Z]", "[^A-Za-z0-9]")
    ]
    features = [
        length,
        *(
            count / length
            for count in (class_changes, syllables, dictionary_chars, *class_counts)
        ),
        *(value.rlike(pattern) for pattern in _VALUE_PATTERNS.values()),
        *(before.rlike(pattern) for pattern in _BEFORE_PATTERNS.values()),
        concat_ws(" ", before, after).rlike(_SAMPLE_WORD),
        *(path.rlike(pattern) for pattern in _PATH_PATTERNS.values()),
    ]
    return array(*(feature.cast("double") for feature in features))
