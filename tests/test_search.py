"""Test the ID search index against a brute-force scan of all IDs."""

import random

import pytest

from patronage.search import jobs
from patronage.search.index import look_up_searches, build_index, extend_index
from tests.support import read_rows, get_stage_path, write_tables


def listing(spark, rows):
    return spark.createDataFrame(rows, "directory string, id long")


def build_index_brute_force(rows, max_suggestions):
    entries = []
    for directory in {directory for directory, _ in rows} - {None}:
        ids = sorted({id_ for name, id_ in rows if name == directory} - {None})
        for substring in {
            str(id_)[start:end]
            for id_ in ids
            for start in range(21)
            for end in range(start, 21)
        }:
            matches = [id_ for id_ in ids if substring in str(id_)]
            exact_match = next((id_ for id_ in matches if str(id_) == substring), None)
            entries.append(
                (
                    directory,
                    substring,
                    len(matches),
                    matches[:max_suggestions],
                    exact_match,
                )
            )
    return sorted(entries)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    edge_cases = [
        ("a", 0),
        ("a", -17),
        ("a", 1111),
        ("a", 1007),
        ("b", 2**63 - 1),
        ("b", None),
        (None, 5),
        ("b", 7),
        ("b", 7),
    ]
    return edge_cases + [
        (rng.choice("aab"), rng.randrange(10 ** rng.randint(1, 6))) for _ in range(700)
    ]


@pytest.mark.parametrize("block_ids, merged_blocks", [(100_000, 4096), (10, 3)])
def test_index_matches_brute_force_at_any_merge_depth(
    spark, rows, block_ids, merged_blocks
):
    assert sorted(
        build_index(listing(spark, rows), 7, block_ids, merged_blocks).collect()
    ) == build_index_brute_force(rows, 7)


def test_incremental_index_matches_full_build(spark, rows):
    index_df = build_index(listing(spark, []))
    for batch in (rows[:400], rows[300:]):
        index_df = extend_index(index_df, listing(spark, batch))
    assert sorted(index_df.collect()) == build_index_brute_force(rows, 50)


def test_lookup_sorts_numerically_and_respects_leading_zeros(spark):
    index_df = build_index(
        listing(spark, [("a", id_) for id_ in (7, 77, 107, 70, 1070)]), count=4
    )
    searches_df = spark.sql(
        "VALUES ('a', '7'), ('a', '07'), ('a', ''), ('a', '9'), ('a', NULL), ('b', '77')"
    )
    results = look_up_searches(
        searches_df.toDF("directory", "search_text"), index_df
    ).collect()
    assert {row.search_text: row[2:] for row in results} == {
        "7": (5, [7, 70, 77, 107], 7),
        "07": (2, [107, 1070], None),
        "": (5, [7, 70, 77, 107], None),
        **dict.fromkeys(["9", None, "77"], (0, [], None)),
    }


def test_new_visitor_events_rebuild_only_visitor_index(spark, awkward_dir, tmp_path):
    tables = {
        name: read_rows(awkward_dir, name)
        for name in ("retail_lines", "visitor_events")
    }
    job_dirs = write_tables(tmp_path / "data", **tables), f"{tmp_path}/output"
    jobs.id_search_index(spark, *job_dirs)
    new_event = {
        "event_ms": 0,
        "visitor_id": 987654,
        "event_type": "addtocart",
        "item_id": 1,
    }
    write_tables(job_dirs[0], visitor_events=[*tables["visitor_events"], new_event])
    assert jobs.id_search_index(spark, *job_dirs).filter(
        "search_text = '8765'"
    ).first().suggestions == [987654]
    assert [
        get_stage_path(job_dirs[1], f"search/{name}_ids").name
        for name in ("customer", "visitor")
    ] == ["v1", "v2"]
