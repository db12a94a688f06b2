"""A stream over a folder takes small files together: its cost follows the data, not the number of files."""

import os

import pytest

from sluice.plans import revenue, streams, text
from sluice.streaming import jobs


@pytest.mark.parametrize(("job", "table"), [
    (revenue.order_revenue_daily, "order_messages"),
    (streams.cdc_mirror_upsert, "cdc_changes"),
    (streams.order_late_split_stream, "order_messages"),
    (streams.order_keyed_sum, "order_messages"),
    (text.word_count, "text_lines"),
    (streams.sensor_resumable_totals, "sensor_readings"),
    (streams.order_late_updates_stream, "order_messages"),
    (streams.sighting_enrich_cached, "car_sightings"),
    (streams.sighting_enrich_fresh, "car_sightings"),
], ids=lambda value: getattr(value, "__name__", ""))
def test_small_files_share_a_batch(spark, data_root, tmp_path, monkeypatch, job, table):
    source, run, checkpoints = os.path.join(data_root, "sf0.001"), jobs.run_until_caught_up, []
    for name in {table, "monitors"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(jobs, "run_until_caught_up", lambda writer, at: (checkpoints.append(at), run(writer, at)))
    assert job(spark, str(tmp_path)).count() > 0
    for checkpoint in checkpoints:
        assert [name for name in os.listdir(f"{checkpoint.removeprefix('file:')}/commits") if name.isdigit()] == ["0"]
