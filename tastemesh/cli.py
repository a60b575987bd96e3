"""Command-line interface. Each command runs one job and shows the first rows of its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.canopy import Radii
from tastemesh.operators.ranking import deduplicate_scores
from tastemesh.operators.skipgram import SkipGram
from tastemesh.operators.vectors import USER_VECTOR_SIZE, filter_valid_vectors
from tastemesh.plans import (
    clustering,
    embedding,
    experiments,
    incremental,
    preparation,
    recommending,
    serving,
    tuning,
)
from tastemesh.queries.catalog import all_queries
from tastemesh.runtime.session import get_session
from tastemesh.streaming import clusters, ratings, recommendations
from tastemesh.streaming.inbox import FileStreamSource


def run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
):
    """Run a predefined query against a directory of the standard input tables."""
    result_df = all_queries()[name](spark, data_dir)
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


COMMANDS: dict[str, Callable] = {
    "clean-event-log": preparation.clean_event_log,
    "sample-cohorts": preparation.sample_cohorts,
    "events-to-cohorts": preparation.events_to_cohorts,
    "export-ratings": preparation.export_ratings,
    "split-ratings": preparation.store_halves,
    "experiment-weighted": experiments.experiment_weighted,
    "experiment-similarity": experiments.experiment_similarity,
    "experiment-bipolar": experiments.experiment_bipolar,
    "experiment-clustered": experiments.experiment_clustered,
    "sweep-embedding": tuning.embedding_settings_sweep,
    "embed-users": embedding.embed_users,
    "refresh-users": embedding.refresh_users,
    "publish-vectors": serving.publish_vectors,
    "save-model": serving.save_user_model,
    "load-models": serving.load_saved_models,
    "train-model": serving.train_and_search_model,
    "search-model": serving.search_model,
    "similar-by-id": serving.similar_by_id,
    "similar-by-vector": serving.similar_by_vector,
    "cluster-users": clustering.cluster_users,
    "kmeans": clustering.kmeans_from_centers,
    "recommend-from-events": recommending.recommend_from_events,
    "recommend-clustered": recommending.recommend_clustered,
    "recommend-embedded": recommending.recommend_embedded,
    "upsert-event-ratings": incremental.upsert_event_ratings,
    "update-item-deviations": incremental.update_item_deviations,
    "stream-clean-event-log": ratings.clean_event_log,
    "stream-daily-item-scores": ratings.daily_item_scores,
    "stream-item-means": ratings.item_means,
    "stream-prediction-error": ratings.prediction_error,
    "stream-recommendations": recommendations.weighted_recommendations,
    "stream-embedded-recommendations": recommendations.embedded_recommendations,
    "stream-assign-clusters": clusters.assign_clusters,
    "stream-kmeans": clusters.kmeans,
    "query": run_query,
}

# argparse options for each job parameter. Parameters without an entry keep their defaults.
_ARGUMENTS = {
    "source": {"help": "text files, or the folder that holds the cohort folders"},
    "output": {"help": "folder for the results; give it again to resume"},
    "rows": {"help": "Parquet table of raw ratings or vectors"},
    "events": {"help": "Parquet table of shop events"},
    "sequences": {"help": "Parquet table of sequence_id and tokens"},
    "vectors": {"help": "Parquet table of user_id and vector"},
    "centers": {"help": "Parquet table of cluster_id and center"},
    "scores": {"help": "Parquet table of trial, user_id, item_id and prediction"},
    "requests": {"help": "Parquet table of request_id, user_id, vector and num"},
    "inbox": {"help": "folder in which files arrive"},
    "path": {"help": "folder for the new model"},
    "model": {"help": "folder of a saved model"},
    "word": {"help": "search near this word"},
    "vector": {"type": float, "nargs": "+", "help": "search near this vector"},
    "root": {"help": "folder that holds the model folders"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(all_queries()),
        "metavar": "name",
    },
    "data_dir": {"help": "folder of the input tables"},
    "save_to": {"help": "new folder for the result as Parquet"},
    "earlier": {"help": "output folder of the previous refresh"},
    "later_passes": {
        "type": int,
        "help": "training passes for a model that is continued",
    },
    "threshold": {"type": int, "help": "keep users with more items than this"},
    "min_similarity": {
        "type": float,
        "help": "link items that are more similar than this",
    },
    "single_file": {"action": "store_true", "help": "write one file, through one task"},
    "cohort_size": {"type": int, "help": "users in a cohort"},
    "count": {"type": int, "help": "number of cohorts"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "decay_scale_ms": {"type": int, "help": "age at which a rating is halved"},
    "radii": {
        "type": float,
        "nargs": 2,
        "metavar": ("LOOSE", "TIGHT"),
        "help": "canopy radii",
    },
    "max_iterations": {"type": int, "help": "most k-means iterations"},
    "n": {"type": int, "help": "items in a list"},
    "size": {"type": int, "help": "numbers in a supplied vector"},
    "walk_lengths": {"type": int, "nargs": "+", "help": "walk lengths to compare"},
    "vector_sizes": {"type": int, "nargs": "+", "help": "vector sizes to compare"},
}
_TRAINING_OPTIONS = {
    "vector_size": "numbers to learn",
    "window": "contexts on either side of a token",
    "min_count": "fewest occurrences of a token that is learned",
    "learning_rate": "rate of the first pass",
    "sentence_length": "tokens after which a sequence is cut",
    "passes": "training passes; 0 keeps the starting vectors",
    "shards": "fewest parts that are trained side by side",
    "block_tokens": "most tokens whose vectors one task holds",
    "seed": "seed of the random draws",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, using the job's own parameters and defaults."""
    parser = argparse.ArgumentParser(prog="tastemesh", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the selected job and return its result, or the first result if it returns several."""
    job = COMMANDS[args.command]
    parameter_names = (
        name for name in inspect.signature(job).parameters if name in args
    )
    result = job(
        **{name: _resolve_argument(spark, name, args) for name in parameter_names}
    )
    result = result[0] if isinstance(result, tuple) else result
    return (
        experiments.with_mean(result)
        if args.command.startswith("experiment")
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and show its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastemesh").setLevel(logging.INFO)
    result_df = run(get_session(f"tastemesh {args.command}", args.local), args)
    if result_df is not None:
        result_df.show(args.show, truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.set_defaults(spark=None, settings=None, training=None)
    for name, parameter in parameters.items():
        if name in _ARGUMENTS and parameter.default is parameter.empty:
            parser.add_argument(name, **_ARGUMENTS[name])
        elif name in _ARGUMENTS:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(option, default=parameter.default, **_ARGUMENTS[name])
    if "vectors" in parameters and "size" not in parameters:
        parser.add_argument("--size", default=USER_VECTOR_SIZE, **_ARGUMENTS["size"])
    if "inbox" in parameters:
        parser.add_argument(
            "--every", help="keep running, with a batch every e.g. '5 minutes'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one batch"
        )
    if "trials" in parameters:
        defaults = parameters["trials"].default
        add_option = parser.add_argument_group("how trials are run").add_argument
        add_option(
            "--trials", type=int, default=defaults.count, help="number of trials"
        )
        add_option(
            "--decay-scale-ms",
            default=defaults.decay_scale_ms,
            **_ARGUMENTS["decay_scale_ms"],
        )
    if "settings" in parameters:
        defaults = parameters["settings"].default
        add_option = parser.add_argument_group(
            "how user vectors are learned"
        ).add_argument
        add_option(
            "--walk-length",
            type=int,
            default=defaults.walk_length,
            help="vertices in a walk",
        )
        add_option(
            "--walks-per-vertex",
            type=int,
            help="a fixed number instead of one per neighbour",
        )
        add_option(
            "--step-rule",
            default=defaults.step_rule,
            help="gap, proportional or uniform",
        )
        _add_training_arguments(parser, defaults.training)
    if "training" in parameters:
        _add_training_arguments(parser, parameters["training"].default)


def _add_training_arguments(
    parser: argparse.ArgumentParser, defaults: SkipGram
) -> None:
    add_option = parser.add_argument_group("how vectors are trained").add_argument
    for name, help_text in _TRAINING_OPTIONS.items():
        default = getattr(defaults, name)
        add_option(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=help_text,
        )


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    """Resolve a job parameter from the CLI arguments, loading tables and building configs."""
    value = getattr(args, name)
    match name:
        case "spark":
            return spark
        case "rows" | "events" | "requests" | "sequences":
            return spark.read.parquet(value)
        case "scores":
            return deduplicate_scores(spark.read.parquet(value), ["trial"])
        case "vectors" | "centers":
            return filter_valid_vectors(
                spark.read.parquet(value), args.size, name.removesuffix("s")
            )
        case "inbox":
            return FileStreamSource(spark, value, args.files_per_batch, args.every)
        case "trials":
            return experiments.Trials(value, args.decay_scale_ms)
        case "radii":
            return value and Radii(*value)
        case "training":
            return SkipGram(
                **{option: getattr(args, option) for option in _TRAINING_OPTIONS}
            )
        case "settings":
            walk_settings = (args.walk_length, args.walks_per_vertex, args.step_rule)
            return embedding.Embedding(
                *walk_settings, _resolve_argument(spark, "training", args)
            )
    return value
