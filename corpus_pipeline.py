"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. Its output is checkpointed as Parquet and read back as the next stage's ``docs``, so losing
an executor requires recomputing at most part of one stage.

Every stage processes texts of any length without truncation, drops all input columns outside the
``documents`` schema regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tastemesh.llm import jaccard, mixing, pieces, quality, secret_scan
from tastemesh.llm.batches import set_max_batch_bytes
from tastemesh.llm.queries import SOURCE_WEIGHTS, training_labels
from tastemesh.llm.tables import read_table
from tastemesh.runtime.runs import RunFolder
from tastemesh.runtime.scratch import new_scratch_path

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Over five stages an executor's heap grows to its limit, leaving less memory for Python workers.
_BATCH_BYTES = 4 * 2**20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and drop rejected and blank documents.

    Null text is treated as blank. Classification depends only on the text, so duplicate rows get
    the same result.
    """
    set_max_batch_bytes(spark, _BATCH_BYTES)
    model = quality.train_classifier(docs, training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs.select(_COLUMNS), model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null and blank texts never count as duplicates and are kept. See `jaccard.drop_near_duplicates`
    for how rows with duplicate or null IDs are distinguished.
    """
    set_max_batch_bytes(spark, _BATCH_BYTES)
    return jaccard.drop_near_duplicates(docs.select(_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving documents without secrets unchanged.

    All rows are kept, including duplicates. Null text stays null, and a null source is treated as
    an empty path.
    """
    scanned_df = secret_scan.scan_secrets(
        docs, secret_scan.train_starter_scanner(spark), "source"
    )
    return _recompute_n_chars(scanned_df.withColumn("text", col("redacted")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its exact word budget. A document sampled twice produces two rows.

    Null is treated as its own source. Null and blank texts are dropped, and duplicate rows are
    counted separately.
    """
    return _recompute_n_chars(
        mixing.mix(docs.select(_COLUMNS), mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and verify the round trip.

    Null or empty text produces no tokens. Nulls in other columns and duplicate rows are preserved.
    """
    set_max_batch_bytes(spark, _BATCH_BYTES)
    encoded_df = pieces.encode(docs, verify=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trip"
    )


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, using only its five standard columns.

    If an ``output`` directory is given, an interrupted run resumes after its last completed stage.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    if output is None:
        run_folder = RunFolder(spark, new_scratch_path(spark, "corpus"))
    else:
        run_folder = RunFolder.open(spark, output, documents=docs, labels=labels)
    for name, stage in PIPELINE_STAGES:
        docs = run_folder.table(
            name, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
        )
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(_COLUMNS)
