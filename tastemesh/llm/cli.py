"""Command-line interface. Each command reads Parquet, runs one operator and writes Parquet."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.llm import (
    alignment,
    byte_pairs,
    chat,
    extraction,
    fertility,
    fingerprints,
    jaccard,
    mixing,
    pieces,
    pii,
    whitening,
)
from tastemesh.llm.quality import score_quality, train_classifier
from tastemesh.llm.secret_scan import scan_secrets, train_starter_scanner, train_scanner
from tastemesh.llm.vocabularies import BYTE_MERGES, BYTE_RANKS, PIECE_MODEL
from tastemesh.runtime import files
from tastemesh.runtime.session import get_session


def fingerprint(documents: DataFrame, scale: int = fingerprints.SCALE) -> DataFrame:
    """Compute a fingerprint sketch for each document."""
    return fingerprints.add_sketch(documents, scale=scale).drop("text")


def format_chats(
    turns: DataFrame, budget: int = chat.WindowSettings.budget
) -> DataFrame:
    """Split conversations into training windows with loss masks."""
    return chat.format_chats(
        turns, chat.WindowSettings(budget, history_tokens=budget // 4)
    )


def extract(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Extract the main text of web pages."""
    model = None if labelled is None else extraction.train_extractor(labelled)
    return extraction.extract_main_text(pages, model).drop("html")


def redact_secrets(
    documents: DataFrame, findings: DataFrame | None = None, path_column: str = ""
) -> DataFrame:
    """Replace the credentials in each text with a placeholder."""
    spark = documents.sparkSession
    forest = (
        train_starter_scanner(spark) if findings is None else train_scanner(findings)
    )
    scanned = scan_secrets(documents, forest, path_column)
    return scanned.drop("text").withColumnRenamed("redacted", "text")


def link_copies(
    documents: DataFrame, percent: int = jaccard.JoinSettings.percent
) -> DataFrame:
    """Assign each document the id of its cluster of exact and near-duplicates."""
    return jaccard.link_documents(documents, jaccard.JoinSettings(percent))


def apply_rules(documents: DataFrame) -> DataFrame:
    """Apply quality rules based on word counts and tokenizer fertility to each document."""
    return fertility.apply_rules(documents)


def mix(
    documents: DataFrame,
    weights: str,
    share: float = mixing.MixSettings.share,
    max_epochs: float = mixing.MixSettings.max_epochs,
) -> DataFrame:
    """Mix sources using JSON weights such as {"web": 3, "books": 1}."""
    settings = mixing.MixSettings(share, max_epochs)
    return mixing.mix(documents, mixing.named_weights(json.loads(weights)), settings)


def mask_personal_data(
    documents: DataFrame, labelled: DataFrame | None = None
) -> DataFrame:
    """Replace the PII in each text with placeholders."""
    model = None if labelled is None else pii.train_tagger(labelled)
    masked = pii.find_personal_data(documents, model, mask=True)
    return masked.drop("text").withColumnRenamed("masked", "text")


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the quality classifier and score every document."""
    return score_quality(documents, train_classifier(documents, labels)).drop("text")


def encode(documents: DataFrame, model: str = PIECE_MODEL) -> DataFrame:
    """Encode text as SentencePiece token ids."""
    return pieces.encode(documents, model).drop("text")


def decode(encoded: DataFrame, model: str = PIECE_MODEL) -> DataFrame:
    """Decode SentencePiece token ids to text."""
    return pieces.decode(encoded, model).drop("token_ids")


def encode_bytes(documents: DataFrame, ranks: str = BYTE_RANKS) -> DataFrame:
    """Encode text as byte-level BPE token ids."""
    return byte_pairs.encode(documents, ranks).drop("text")


def decode_bytes(encoded: DataFrame, ranks: str = BYTE_RANKS) -> DataFrame:
    """Decode byte-level BPE token ids to bytes."""
    return byte_pairs.decode(encoded, ranks).drop("token_ids")


def align(
    documents: DataFrame, a: str = BYTE_MERGES, b: str = PIECE_MODEL
) -> DataFrame:
    """Encode text with two tokenizers and group the tokens that cover the same bytes."""
    return alignment.align(documents, (a, b))


def count_links(
    aligned: DataFrame, a: str = BYTE_MERGES, b: str = PIECE_MODEL
) -> DataFrame:
    """Count how often each pair of token ids overlaps in aligned texts."""
    return alignment.count_links(aligned, (a, b))


def whiten(
    embeddings: DataFrame, components: int = 0, scale: float = whitening.SCALE
) -> DataFrame:
    """Whiten embeddings using their top principal components (0 uses all components)."""
    quantized = whitening.quantize(embeddings, scale=scale)
    model = whitening.fit_whitening(quantized, components or None)
    return whitening.whiten(quantized, model).drop("embedding")


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "extract": extract,
    "apply-rules": apply_rules,
    "score": score,
    "fingerprint": fingerprint,
    "link-copies": link_copies,
    "redact-secrets": redact_secrets,
    "mask-personal-data": mask_personal_data,
    "mix": mix,
    "format-chats": format_chats,
    "encode": encode,
    "decode": decode,
    "encode-bytes": encode_bytes,
    "decode-bytes": decode_bytes,
    "align": align,
    "count-links": count_links,
    "whiten": whiten,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the signature."""
    parser = argparse.ArgumentParser(
        prog="python -m tastemesh.llm", description=__doc__
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for command, job in COMMANDS.items():
        add_argument = subcommands.add_parser(command, help=job.__doc__).add_argument
        for name, parameter in inspect.signature(job).parameters.items():
            kwargs = (
                {"help": "Parquet"}
                if _is_table(parameter)
                else {"type": parameter.annotation}
            )
            if parameter.default is parameter.empty:
                add_argument(name, **kwargs)
            else:
                add_argument(
                    f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
                )
        add_argument("output", help="new folder for the result")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and publish its output once the write completes."""
    job, kwargs = COMMANDS[args.command], {}
    for name, parameter in inspect.signature(job).parameters.items():
        value = getattr(args, name)
        kwargs[name] = (
            spark.read.parquet(value) if value and _is_table(parameter) else value
        )
    with files.publishing(spark, args.output) as staging_path:
        job(**kwargs).write.parquet(staging_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    args = build_parser().parse_args(argv)
    run(get_session(f"tastemesh {args.command}", args.local), args)


def _is_table(parameter: inspect.Parameter) -> bool:
    return parameter.annotation in (DataFrame, DataFrame | None)
