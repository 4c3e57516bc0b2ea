"""Test that rerunning a job after a crash during an append neither loses nor duplicates rows.

The partially committed directories are simulated, using the layout that Spark's file committer leaves behind.
"""

from pathlib import Path

import pytest

from marquee.plans import bronze, dimensions, silver
from marquee.runtime.workspace import setting
from marquee.schemas import INT, STRING, struct
from marquee.sources.dataset import Dataset
from marquee.sources.tables import Table
from tests.support import assert_rows, day, make_df

PAIR_SCHEMA = struct(n=INT, part=STRING)
ROWS = [(1, "a"), (1, "a"), (1, "b c:%"), (1, None), (2, "a")]


@pytest.fixture(autouse=True)
def one_file_per_row(spark):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        yield


def simulate_interrupted_append(table: Table, num_visible: int) -> None:
    """Revert the table's only append to a partial commit: all tasks finished, only ``num_visible`` files visible."""
    table_dir = Path(table.folder())
    for task_id, file in enumerate(sorted(table_dir.rglob("part-*"))[num_visible:]):
        staged_path = (
            table_dir
            / f"_temporary/0/task_20240101_0001_m_{task_id:06d}"
            / file.relative_to(table_dir)
        )
        staged_path.parent.mkdir(parents=True)
        file.rename(staged_path)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize("visible", [0, 1])
def test_retried_insert_neither_loses_nor_duplicates_rows(
    spark, tmp_path, partition_by, visible
):
    table = Table(spark, str(tmp_path / "table"), PAIR_SCHEMA, partition_by)
    table.append(make_df(spark, ROWS, PAIR_SCHEMA))
    simulate_interrupted_append(table, visible)
    table.insert_new(make_df(spark, ROWS, PAIR_SCHEMA), ["n"])
    assert_rows(table.read(), ROWS)
    table.insert_new(make_df(spark, [(3, "a")], PAIR_SCHEMA), ["n"])
    assert_rows(table.read(), [*ROWS, (3, "a")])


@pytest.mark.parametrize(
    ("name", "rows"),
    [("bronze_movies", 4), ("silver_details", 4), ("dim_languages", 2)],
)
@pytest.mark.parametrize("visible", [0, 1])
def test_retried_stage_matches_uninterrupted_run(
    spark, lake, odd_dir, name, rows, visible
):
    documents = [
        (f"movie_{n}.json", f'{{"id": {n // 2}, "original_language": "na"}}')
        for n in range(10, 14)
    ]
    files = make_df(spark, documents, "file_name string, content string")
    codes = Dataset(spark, odd_dir)["language_codes"]
    stages = {
        "bronze_movies": lambda: bronze.load_detail_files(lake, files, day(1)),
        "silver_details": lambda: silver.build_details(lake, lake.bronze_movies.read()),
        "dim_languages": lambda: dimensions.update_languages(
            lake, lake.bronze_movies.read(), lake.ledger.read(), codes
        ),
    }
    for stage in list(stages)[: list(stages).index(name) + 1]:
        stages[stage]()
    table = getattr(lake, name)
    expected = table.read().collect()
    assert len(expected) == rows
    simulate_interrupted_append(table, visible)
    stages[name]()
    assert_rows(table.read(), expected)
