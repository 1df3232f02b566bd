import inspect
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.cli import discover_jobs
from reelmart.plans.statements import load_job_sql
from reelmart.sources import folders, versioned
from reelmart.sources.versioned import VersionedFolder
from reelmart.streaming import jobs
from tests.awkward import EdgeCaseGenerator
from tests.compare import assert_matches_sql, assert_same_rows, get_query_plan, rows
from tests.data import at, table, write_file

STREAMING_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == jobs.__name__
]
STREAMED_FILES = ("payment", "rental", "extract_line", "change_request")


class StreamingJobHarness:
    """Writes files to an input directory and runs a streaming job with one micro-batch per file."""

    def __init__(self, spark, base_dir: Path, job, data_dir: str):
        self.inbox = base_dir / "inbox"
        self.out_dir = str(base_dir / "out")
        self.deliveries = 0
        static_args = (
            [data_dir] if "data_dir" in inspect.signature(job).parameters else []
        )
        self.run = lambda: job(
            spark, *static_args, str(self.inbox), self.out_dir, files_per_batch=1
        )

    def deliver(self, **files):
        self.deliveries += 1
        for name, records in files.items():
            write_file(self.inbox / name / f"{self.deliveries}.parquet", name, records)
        return self


@pytest.fixture
def rehearse(spark, tmp_path, empty_dir):
    return lambda job, data_dir=empty_dir: StreamingJobHarness(
        spark, tmp_path, job, data_dir
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    rehearse, make_data, monkeypatch, job
):
    files = EdgeCaseGenerator(2).files()
    for name, key in [("rental", "rental_id"), ("extract_line", "line_id")]:
        files[name] = [
            {key: row_id} | row for row_id, row in enumerate(files[name], start=1)
        ]
    data_dir = make_data(**files)
    stream = rehearse(job, data_dir)
    for batch in range(3):
        stream.deliver(**{name: files[name][batch::3] for name in STREAMED_FILES})

    create_file = folders.create_file
    failure_points = ["after", "before"]

    def fail_on_second_batch(spark, path, text):
        fail_at = (
            failure_points.pop()
            if failure_points and 'last_batch": 1' in text
            else None
        )
        if fail_at != "before":
            create_file(spark, path, text)
        if fail_at:
            raise OSError("stopped")

    monkeypatch.setattr(folders, "create_file", fail_on_second_batch)
    monkeypatch.setattr(versioned, "UPSERTS_PER_FOLD", 1)
    monkeypatch.setattr(versioned, "MAX_PIECES_PER_PART", 2)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream.run()
    result_df = stream.run()
    assert "NestedLoop" not in get_query_plan(result_df)
    assert_matches_sql(result_df, load_job_sql(job), data_dir)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_empty_input_produces_empty_table(rehearse, empty_dir, job):
    assert_matches_sql(rehearse(job).run(), load_job_sql(job), empty_dir)


def test_payment_resent_with_different_utc_offset_is_deduplicated(spark, rehearse):
    def make_lines(first_id, timestamp):
        # The second line is intentionally truncated.
        lines = [f"1\t1\t1\t1\t2.5\t{timestamp}", "1\t1"]
        records = [
            (first_id + n, "payment_p2022_03.csv", line) for n, line in enumerate(lines)
        ]
        return table("line_id file_name line", *records)

    stream = rehearse(jobs.stream_payment_ingest)
    stream.deliver(extract_line=make_lines(1, "2022-03-31 23:30:00+00")).run()
    ingested_df = stream.deliver(
        extract_line=make_lines(3, "2022-04-01 00:30:00+01")
    ).run()
    assert rows(ingested_df.select("payment_month")) == [("2022-03",)]
    quarantined_df = VersionedFolder(spark, stream.out_dir).read("quarantine")
    assert_same_rows(quarantined_df.select("line_id"), [(2,), (4,)])


def test_file_with_old_modification_time_is_processed(rehearse):
    stream = rehearse(jobs.stream_customer_visits)
    stream.deliver(rental=[{"customer_id": 1}]).run()
    stream.deliver(rental=[{"customer_id": 2}])
    os.utime(stream.inbox / "rental" / "2.parquet", (0, 0))
    assert stream.run().count() == 2


def test_refund_removes_customer_from_rewards(rehearse, make_data):
    stream = rehearse(jobs.stream_rewards, make_data(customer_account=[{}]))
    assert stream.deliver(payment=[{"amount": "3.00"}] * 8).run().count() == 1
    assert stream.deliver(payment=[{"amount": "-4.00"}]).run().count() == 0


def test_late_arriving_rental_merges_visits_across_months(rehearse):
    first, middle, last = map(
        at, ["2022-01-31 23:30", "2022-02-01 00:00", "2022-02-01 00:30"]
    )
    stream = rehearse(jobs.stream_customer_visits)
    assert (
        stream.deliver(rental=table("rental_date", (first,), (last,))).run().count()
        == 2
    )
    merged_df = stream.deliver(rental=[{"rental_id": 3, "rental_date": middle}]).run()
    assert rows(merged_df) == [(1, first, last, 3)]


def test_rentals_and_payments_match_regardless_of_arrival_order(rehearse):
    stream = rehearse(jobs.stream_rental_payment_match)
    stream.deliver(
        rental=[{"rental_id": 1}], payment=table("payment_id rental_id", (20, 2))
    )
    assert rows(stream.run().select("rental_id", "payment_id")) == [(1, None)]
    stream.deliver(
        rental=[{"rental_id": 2}], payment=table("payment_id rental_id", (10, 1))
    )
    assert_same_rows(stream.run().select("rental_id", "payment_id"), [(1, 10), (2, 20)])
    stream.deliver(
        payment=table("payment_id rental_id payment_date", (30, 1, "2022-02-01"))
    )
    assert_same_rows(stream.run().select("rental_id", "payment_id"), [(1, 10), (2, 20)])


def test_restart_fails_when_checkpoint_is_missing(spark, rehearse):
    stream = rehearse(jobs.stream_customer_visits)
    with VersionedFolder(spark, stream.out_dir).revise() as revision:
        revision.notes["visit_last_batch"] = 4
    with pytest.raises(RuntimeError, match="_progress/visit is gone"):
        stream.run()
