"""Tests for batch job outputs and recovery from interruptions, mostly run through the CLI."""

import inspect
import random
import re
import uuid
from collections import Counter

import pytest

from tastemesh import cli
from tastemesh.runtime.runs import RunFolder, RunMismatchError
from tests.helpers import TIMESTAMPED_RATING_SCHEMA, assert_rows_equal, rows, table


def command(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def read_output_lines(folder):
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


def make_two_communities(seed):
    """Generate ratings where users 0-14 rate items 0-11 and users 15-29 rate items 100-111."""
    rng = random.Random(seed)
    return [
        (user, item + user // 15 * 100, float(1 + index % 5), 1_700_000_000_000 + index)
        for user in range(30)
        for index, item in enumerate(rng.sample(range(12), 7))
    ]


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_help_lists_required_job_parameters(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(cli.COMMANDS[name]).parameters.values():
        if parameter.default is parameter.empty and parameter.name != "spark":
            assert f"\n  {parameter.name} " in usage


def test_clean_event_log_is_idempotent_after_interruption(
    spark, tmp_path, publications
):
    # Synthetic log with a header and a truncated line.
    log = [
        "time,user,event,item",
        "1,7,view,10",
        "3,7,addtocart,10",
        "4,7,view,10",
        "5,7,view,20",
    ]
    (tmp_path / "log.csv").write_text("\n".join([*log, "6,8,view,10", "7,8,vi"]))
    args = ["clean-event-log", tmp_path / "log.csv", tmp_path / "out", "--threshold", 1]
    with publications.stopping_before("ratings-gt-1"):
        command(spark, *args)
    assert not (tmp_path / "out" / "ratings-gt-1").exists()
    for _ in range(2):
        assert_rows_equal(rows(command(spark, *args)), [(7, 10, 2, 3), (7, 20, 1, 5)])
    assert read_output_lines(tmp_path / "out" / "ratings-gt-1") == [
        "(7,(10,2,3))",
        "(7,(20,1,5))",
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lines")
    assert sorted(rows(rejected_df, "reason")) == [("bad_ts_ms",), ("too_few_fields",)]

    (tmp_path / "log.csv").write_text("\n".join(log))
    with pytest.raises(RunMismatchError):
        command(spark, *args)


def test_resumed_cohort_sampling_matches_uninterrupted_run(
    spark, tmp_path, publications
):
    (tmp_path / "dump").write_text(
        "".join(f"{user} 5 3.50 99\n" * 2 for user in range(40))
    )

    def run_sampling(output):
        options = ["--cohort-size", 4, "--count", 3]
        return rows(
            command(spark, "sample-cohorts", tmp_path / "dump", output, *options)
        )

    with publications.stopping_before("stopped/4-1"):
        run_sampling(tmp_path / "stopped")
    assert_rows_equal(
        run_sampling(tmp_path / "stopped"), run_sampling(tmp_path / "unbroken")
    )
    lines = Counter(read_output_lines(tmp_path / "stopped" / "4-2"))
    assert list(lines.values()) == [2] * 4 and all(
        line.endswith(",(5,3.50,99))") for line in lines
    )


def experiment(spark, tmp_path, variant, output):
    """Run two trials of a variant on cohorts or a rating dump, writing the input on first use."""
    source = tmp_path / "source"
    options = ["--trials", 2]
    line_format = (
        "{} {} {} 1700000000\n" if variant == "bipolar" else "({},({},{},{}))\n"
    )
    for cohort in range(0 if source.exists() else 3):
        (source / f"30-{cohort}").mkdir(parents=True)
        lines = (line_format.format(*row) for row in make_two_communities(cohort))
        (source / f"30-{cohort}" / "part").write_text("".join(lines))
    if variant == "bipolar":
        source /= "30-0"
    if variant == "clustered":
        options += ["--walk-length", 10, "--vector-size", 8, "--passes", 1]
    return command(spark, f"experiment-{variant}", source, tmp_path / output, *options)


@pytest.fixture
def trial_plans(spark, monkeypatch):
    """Capture each trial's cohort, physical plan and the Spark jobs triggered during planning."""
    captured = []
    original_table = RunFolder.table
    sc = spark.sparkContext

    def table_spy(run, name, build):
        def build_and_capture_plan():
            job_group = uuid.uuid4().hex
            sc.setJobGroup(job_group, name)
            df = build()
            job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
            captured.append(
                (name[-1], df._jdf.queryExecution().executedPlan().toString(), job_ids)
            )
            return df

        return original_table(
            run, name, build_and_capture_plan if name.startswith("trial-") else build
        )

    monkeypatch.setattr(RunFolder, "table", table_spy)
    return captured


@pytest.mark.parametrize("variant", ["weighted", "similarity", "bipolar", "clustered"])
def test_trials_prune_cohort_partitions_and_publish_exactly_once(
    spark, tmp_path, publications, trial_plans, variant
):
    with publications.stopping_before("trial-1"):
        experiment(spark, tmp_path, variant, "stopped")
    assert (tmp_path / "stopped" / "trial-0").exists()
    published_count = len(publications.paths)
    resumed_df = experiment(spark, tmp_path, variant, "stopped")
    assert [path[-1] for path in publications.paths if "trial-" in path] == ["0", "1"]
    new_outputs = [
        path.rpartition("/")[2] for path in publications.paths[published_count:]
    ]
    assert new_outputs == ["trial-1", "report", "mean"]
    counts = [
        ("0", 210, 150, 60, 0),
        ("1", 210, 150, 60, 0),
        ("mean", None, None, None, None),
    ]
    columns = ["trial", "all_rows", "train_rows", "test_rows", "overlap_rows"]
    assert_rows_equal(rows(resumed_df, *columns), counts)
    assert_rows_equal(
        rows(resumed_df), rows(experiment(spark, tmp_path, variant, "unbroken"))
    )
    for cohort, plan, job_ids in trial_plans:
        filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
        assert filters and all(
            predicate.endswith(f" = {cohort})") for predicate in filters
        )
        assert "ExistingRDD" not in plan and not job_ids
    assert len(trial_plans) == 5


@pytest.mark.parametrize("variant", ["weighted", "similarity"])
def test_trial_metrics_match_for_small_and_large_table_plans(
    spark, tight, tmp_path, variant
):
    expected = rows(experiment(spark, tmp_path, variant, "small"))
    assert_rows_equal(rows(experiment(tight, tmp_path, variant, "large")), expected)


def test_trains_saves_loads_and_searches_model(spark, tmp_path):
    sentences = [
        (n, ["a", "", "b"] * 4 if n % 2 else ["x", "y"] * 6) for n in range(20)
    ]
    corpus_df = table(
        spark, "sequence_id bigint, tokens array<string>", [*sentences, (20, ["z"] * 6)]
    )
    corpus_df.write.parquet(f"{tmp_path}/corpus")
    options = [
        "--vector-size",
        4,
        "--window",
        2,
        "--min-count",
        7,
        "--learning-rate",
        0.05,
    ]
    options += ["--sentence-length", 6, "--passes", 2, "--seed", 3]
    summary_df = command(
        spark, "train-model", tmp_path / "corpus", tmp_path / "out", *options
    )
    vocabulary = {word: rest for word, *rest in rows(summary_df)}
    assert vocabulary.keys() == {"", "a", "b", "x", "y"}
    vector, size, count, neighbors, similarities = vocabulary["x"]
    assert (len(vector), size, count, len(neighbors)) == (4, 4, 5, 4)

    def search(*args):
        result_df = command(spark, "search-model", tmp_path / "out" / "model", *args)
        return rows(result_df, "word", "similarity")

    assert search("--word", "x") == list(zip(neighbors, similarities))
    assert search("--vector", *(f"{value:.12f}" for value in vector), "--n", 1) == [
        ("x", 1.0)
    ]
    for args, message in (
        (["--word", "z"], "unknown"),
        (["--word", "x", "--n", 0], "too few"),
    ):
        with pytest.raises(ValueError, match=message):
            search(*args)


def test_recommend_embedded_persists_walks_and_detects_communities(
    spark, tmp_path, publications
):
    isolated_user_rows = [(99, 900 + n, float(n), n) for n in range(3)]
    table(
        spark, TIMESTAMPED_RATING_SCHEMA, make_two_communities(1) + isolated_user_rows
    ).write.parquet(f"{tmp_path}/ratings")
    args = ["recommend-embedded", tmp_path / "ratings", tmp_path / "out"]
    args += ["--walk-length", 20, "--vector-size", 16, "--passes", 2, "--n", 3]
    with publications.stopping_before("out/vectors"):
        command(spark, *args)
    assert (tmp_path / "out" / "walks").exists()
    *members, isolated_user = sorted(rows(command(spark, *args)))
    assert isolated_user == (99, 2, None, [])
    clusters_a, clusters_b = (
        {row[2] for row in members if row[0] // 15 == community} for community in (0, 1)
    )
    assert not clusters_a & clusters_b
    assert max(len(items) for *_, items in members) == 3
    tables = {path.name for path in (tmp_path / "out").iterdir()}
    assert {"vectors", "centers", "costs", "lists"} <= tables


def test_incremental_refresh_preserves_vertex_ids_and_embedding_space(spark, tmp_path):
    ratings_df = table(spark, TIMESTAMPED_RATING_SCHEMA, make_two_communities(1))
    ratings_df.filter("user_id % 15 > 0").write.parquet(f"{tmp_path}/january")
    ratings_df.write.parquet(f"{tmp_path}/february")

    def refresh(month, *options):
        output = tmp_path / f"{month}-users"
        settings = ["--walk-length", 10, "--vector-size", 8, "--passes", 1, *options]
        embeddings_df = command(
            spark, "refresh-users", tmp_path / month, output, *settings
        )
        vertex_ids = rows(spark.read.parquet(f"{output}/vertices"), "user_id", "vertex")
        return dict(rows(embeddings_df, "user_id", "vector")), dict(vertex_ids)

    warm_start_options = ["--earlier", tmp_path / "january-users", "--later-passes", 0]
    with pytest.raises(FileNotFoundError):
        refresh("february", *warm_start_options)
    vectors, vertex_ids = refresh("january")
    new_vectors, new_vertex_ids = refresh("february", *warm_start_options)
    assert new_vertex_ids.items() > vertex_ids.items()
    assert {new_vertex_ids[0], new_vertex_ids[15]} == {28, 29}
    common_users = [
        user for user, vector in vectors.items() if vector and new_vectors[user]
    ]
    assert len(common_users) > 20 and all(
        new_vectors[user] == vectors[user] for user in common_users
    )
