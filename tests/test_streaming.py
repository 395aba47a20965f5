"""Streams over landed files, on small made-up rows."""

from tablewash.schema import EMPLOYEE_COLUMNS
from tablewash.streaming.landing import stream_dedup


def test_late_row_with_smaller_id_wins_without_kept_state(spark, tmp_path):
    schema = ", ".join(["row_id long", *[f"{c} string" for c in EMPLOYEE_COLUMNS]])
    for k, ids in enumerate([(5, 7), (3,)]):
        rows = spark.createDataFrame([(i, *["x"] * len(EMPLOYEE_COLUMNS)) for i in ids], schema)
        rows.coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
    args = (spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/progress", rows.schema)
    assert [r.row_id for r in stream_dedup(*args).collect()] == [3]
    assert [r.row_id for r in stream_dedup(*args).collect()] == [3]  # started again: nothing is lost or doubled
    assert not (tmp_path / "progress" / "state").exists()
