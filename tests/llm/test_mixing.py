from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit, xxhash64

from tastemesh.llm.mixing import (
    MixSettings,
    allocate_mix,
    round_robin_weights,
    mix,
    named_weights,
)
from tastemesh.llm.queries import SOURCE_TARGETS_SQL, SOURCE_WEIGHTS
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    documents,
    has_no_python_udfs,
    text,
    with_conflicting_columns,
)

SOURCES = ["hot", "hot", "hot", "B", "a", "é", None, "hot"]


def corpus(spark, ids=None):
    texts = [text(n, n % 7 * 3) for n in range(120)] + [None, text(0, 5000), " "]
    return documents(
        spark, texts, ids, lambda n: "blank" if n == 122 else SOURCES[n % 8]
    )


def test_targets_match_sql_and_documents_are_allocated_in_hash_order(either):
    df = corpus(either)
    allocated_df = allocate_mix(
        with_conflicting_columns(df, "size", "key", "row"),
        round_robin_weights(SOURCE_WEIGHTS),
    )
    conn = duckdb.connect()
    conn.register("documents", df.toArrow())
    expected = conn.sql(SOURCE_TARGETS_SQL)
    ordered_df = allocated_df.orderBy(xxhash64("doc_id", lit(0)))
    actual = rows(ordered_df, *expected.columns, "source", "taken")
    remaining = {}
    assert_rows_equal([row[:4] for row in actual], expected.fetchall())
    for _, size, source_size, target, source, taken in actual:
        epochs, remainder = divmod(int(target + 0.5), max(source_size, 1))
        extra = min(size, remaining.setdefault(source, remainder))
        remaining[source] -= extra
        assert taken == epochs * size + extra <= 2 * size
    assert set(remaining.values()) == {0}
    assert has_no_python_udfs(allocated_df)


def test_budgets_are_exact_with_duplicate_and_null_ids(either):
    df = corpus(either, ids=[None, 7, 7] * 41)
    weights = named_weights({"hot": 3, "a": 1}, default=0.01)
    settings = MixSettings(share=2.3, max_epochs=4.5)
    columns = ["source", "target", "text", "epoch"]
    mixed_rows = rows(mix(df.union(df), weights, settings), *columns)
    word_counts = Counter()
    for source, target, doc_text, _ in mixed_rows:
        word_counts[source, int(target + 0.5)] += len(doc_text.split())
    assert (
        all(count == budget for (_, budget), count in word_counts.items())
        and len(word_counts) == 5
    )
    assert max(epoch for *_, epoch in mixed_rows) == 4
    repartitioned_mix_df = mix(df.union(df).repartition(5), weights, settings)
    assert_rows_equal(rows(repartitioned_mix_df, *columns), mixed_rows)


def test_allocation_is_capped_at_max_epochs(spark):
    allocated_df = allocate_mix(
        corpus(spark), named_weights({"hot": 1, "a": 9}), MixSettings(share=5)
    )
    for source, size, taken in rows(allocated_df, "source", "size", "taken"):
        assert taken == (2 * size if source in ("hot", "a") else 0)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert rows(mix(documents(spark, []), round_robin_weights(SOURCE_WEIGHTS))) == []
    with pytest.raises(ValueError):
        MixSettings(max_epochs=0)
