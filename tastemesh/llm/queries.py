"""Corpus operators exposed as ``(spark, data_dir)`` queries over the tables in `tables`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tastemesh.llm import (
    alignment,
    byte_pairs,
    extraction,
    fertility,
    jaccard,
    mixing,
    pieces,
    pii,
    quality,
    secret_scan,
    whitening,
)
from tastemesh.llm.tables import read_table
from tastemesh.llm.text import count_matches, text_of
from tastemesh.runtime.scratch import materialize, write_scratch

SOURCE_WEIGHTS = (5, 2, 1)

_PATTERN_KINDS = ["email", "ip", "card", "phone"]
_WHITENED_COMPONENTS = 8
_QUANTIZED_OFFSET = 100_000

BASE_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM texts
),
windows AS (
    SELECT row_id, place, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed QUALIFY place + 8 <= n
),
repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, passage) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n
    FROM repeated, range(8) AS steps(step) GROUP BY row_id
),
lines AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id) LEFT JOIN lines USING (row_id)
"""

SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

DEVIATIONS_SQL = """
WITH usable AS (
    SELECT vec_id, row_number() OVER () AS row_id, embedding FROM embeddings
    WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
),
entries AS (
    SELECT vec_id, row_id, generate_subscripts(embedding, 1) AS i,
           floor(1024 * unnest(embedding)::DOUBLE)::HUGEINT + 100000 AS x
    FROM usable
),
centered AS (
    SELECT vec_id, row_id, count(*) OVER dimension AS n, n * x - sum(x) OVER dimension AS apart
    FROM entries WINDOW dimension AS (PARTITION BY i)
)
SELECT vec_id, unnest(range(1, least(count(*), 8) + 1))::INT AS component, n,
       sum(apart * apart)::BIGINT AS deviation
FROM centered GROUP BY row_id, vec_id, n
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets, candidate and secret counts, and redacted text."""
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        documents, secret_scan.train_starter_scanner(spark), "source"
    )
    secrets = F.filter("candidates", lambda candidate: candidate.is_secret)
    return scanned.select(
        "doc_id",
        size("candidates").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        transform(secrets, lambda secret: secret.dropFields("is_secret")).alias(
            "secrets"
        ),
        "redacted",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and near-duplicate link count.

    Documents are linked when their five-word shingle sets have a Jaccard similarity of 75% or more.
    """
    return jaccard.link_documents(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer metrics and whether it passes the quality rules."""
    evaluated = fertility.apply_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = [
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
        "evenness",
    ]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *metric_cols
    )


def mix_allotments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mix 150% of the corpus size, using each at most twice."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", count_matches(text_of()).alias("size"))
    )
    allocations = mixing.allocate_mix(
        doc_sizes, mixing.round_robin_weights(SOURCE_WEIGHTS), size=col("size")
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based ones."""
    detected = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*_PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_classifier(documents, training_labels(spark, data_dir))
    predicted = (
        (col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode(read_table(spark, data_dir, "documents"), verify=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how typical that is."""
    aligned = write_scratch(
        alignment.align(read_table(spark, data_dir, "documents")), "aligned"
    )

    def hash_if_nonempty(serialized: Column) -> Column:
        return when(serialized != "", sha2(serialized, 256)).otherwise("")

    scored = alignment.score_links(
        aligned, alignment.count_links(aligned), describe=hash_if_nonempty
    )
    return scored.withColumnRenamed("description", "groups_sha256")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates on the top eight principal components.

    ``deviation`` is null if it overflows 64 bits. ``deviation_digits`` always holds it as a string.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = whitening.quantize(embeddings, offset=_QUANTIZED_OFFSET)
    model = whitening.fit_whitening(quantized, _WHITENED_COMPONENTS)
    whitened = materialize(whitening.whiten(quantized, model).drop("embedding"))
    exploded = whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
        col("deviation").cast("string").alias("deviation_digits"),
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return byte_pairs.encode(documents, packed=True, round_trip=True).select(
        "doc_id",
        expr("octet_length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 20% held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
