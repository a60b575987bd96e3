import pytest

from tastemesh.sources import lines
from tests.helpers import TIMESTAMPED_RATING_SCHEMA, assert_rows_equal, rows, table

# All input lines in this file are synthetic, including the malformed ones.
EVENT_LINES = {
    "1000,007,view,10": (1000, 7, "view", 10),
    '2000,1,transaction,20,extra,"unclosed': (2000, 1, "transaction", 20),
    "timestamp,user,event,item": "bad_ts_ms",
    "": "empty_line",
    "1000,1,view": "too_few_fields",
    "1000;1;view;10": "too_few_fields",
    "1000, 1,view,10": "bad_user_id",
    "1000,-1,view,10": "bad_user_id",
    "1000,١,view,10": "bad_user_id",
    "1000,1,View,10": "bad_event_type",
    "1000,1,viewed,10": "bad_event_type",
    "1000,1,view,1234567890123456789": "bad_item_id",
    "1000,1,view,10 ": "bad_item_id",
}
RATING_LINES = {
    "1\t10  3.5 1700000000 note": (1, 10, 3.5, 1_700_000_000_000),
    "2 20 4 0 ": (2, 20, 4.0, 0),
    " 1 10 3 5": "bad_user_id",
    "1 10 3,5 5": "bad_rating",
    "1 10 NaN 5": "bad_rating",
    "1 10 3. 5": "bad_rating",
    "1 10 3 1700000000000000": "bad_ts_s",
    "1 10 3 5": "too_few_fields",
}
TUPLE_LINES = {
    "(1,(10,4.5,1000))": (1, 10, 4.5, 1000),
    "2,(2(0,3,1000,more": (2, 20, 3.0, 1000),
    "(1, (10,4.5,1000))": "bad_item_id",
    "(1,(10,null,1000))": "bad_rating",
    "(1,(10,4": "too_few_fields",
}


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (lines.read_event_log, EVENT_LINES),
        (lines.read_rating_lines, RATING_LINES),
        (lines.read_rating_tuples, TUPLE_LINES),
    ],
)
def test_every_line_is_parsed_or_rejected_with_reason(spark, tmp_path, read, cases):
    (tmp_path / "part.txt").write_text("\n".join(cases) + "\n", encoding="utf-8")
    parsed_df, rejected_df = read(spark, str(tmp_path))
    assert_rows_equal(
        rows(parsed_df),
        [expected for expected in cases.values() if isinstance(expected, tuple)],
    )
    expected_reasons = {
        line: reason for line, reason in cases.items() if isinstance(reason, str)
    }
    assert dict(rows(rejected_df, "line", "reason")) == expected_reasons
    assert all(file.endswith("part.txt") for (file,) in rows(rejected_df, "file"))


def test_rating_tuples_round_trip_through_single_file(spark, tmp_path):
    input_rows = [
        (12, 340, 4.0, 1704067200000),
        (-1, 2**63 - 1, 1e-12, -5),
        (3, 4, -1 / 3, 0),
    ]
    lines.write_rating_tuples(
        table(spark, TIMESTAMPED_RATING_SCHEMA, input_rows),
        f"{tmp_path}/out",
        single_file=True,
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert "(12,(340,4.0,1704067200000))" in part_file.read_text().splitlines()
    reloaded_df = lines.read_rating_tuples(
        spark, f"{tmp_path}/out", lines.EXPORTED_TUPLE_LAYOUT
    ).records
    assert sorted(rows(reloaded_df)) == sorted(input_rows)
