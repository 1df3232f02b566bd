from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.plans.deliveries.jobs import ingest_film_extract, ingest_payment_extracts
from reelmart.plans.statements import load_job_sql
from reelmart.plans.warehouse import build, jobs
from reelmart.plans.warehouse.layout import STAR_COLUMNS
from reelmart.schema import FILM, PAYMENT
from reelmart.sources.inputs import read_tables
from reelmart.sources.tables import FILE_SCHEMAS
from reelmart.sources.versioned import VersionedFolder
from tests.compare import rows, run_sql
from tests.data import table


def build_expected_star(data_dir: str, **job_overrides) -> dict[str, Counter]:
    """Return expected rows per table, excluding `fulltext` and treating empty strings as null."""
    star = {}
    for name in STAR_COLUMNS:
        result = run_sql(
            load_job_sql(job_overrides.get(name, getattr(jobs, name))), data_dir
        )
        compared_columns = [
            column for column in result.column_names if column != "fulltext"
        ]
        star[name] = Counter(
            tuple(
                (column, repr(value))
                for column, value in row.items()
                if value not in ("", None)
            )
            for row in result.select(compared_columns).to_pylist()
        )
    return star


def write_updated_sources(data_dir: str, target_dir: Path) -> str:
    """Write a copy of the source tables with the rental, film and payment extracts merged in."""
    language_ids_sql = "SELECT lookup_id FROM lookup WHERE kind = 'language'"
    statements = {
        "rental": f"SELECT * EXCLUDE (film_id) FROM ({load_job_sql(jobs.merge_fact_rental)})",
        "film": f"""
            SELECT {", ".join(FILM.columns)} FROM (
                FROM film UNION ALL BY NAME FROM ({load_job_sql(ingest_film_extract)})
                WHERE coalesce(release_year, 2000) BETWEEN 1901 AND 2155
                  AND coalesce(rating, 'G') IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
                  AND language_id IN ({language_ids_sql})
                  AND coalesce(original_language_id, language_id) IN ({language_ids_sql}))
            QUALIFY row_number() OVER (
                PARTITION BY film_id ORDER BY last_update DESC, line_id DESC NULLS FIRST) = 1
        """,
        "payment": f"""
            SELECT {", ".join(PAYMENT.columns)}
            FROM (FROM payment UNION ALL BY NAME FROM ({load_job_sql(ingest_payment_extracts)}))
            QUALIFY rank() OVER (
                PARTITION BY payment_id, payment_date ORDER BY line_id DESC NULLS LAST) = 1
        """,
    }
    for name in FILE_SCHEMAS:
        arrow_table = run_sql(statements.get(name, f"FROM {name}"), data_dir)
        pq.write_table(arrow_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def list_published_files(out_dir: str) -> dict[str, set[str]]:
    return {
        name: set(Path(out_dir, f"{name}.csv").glob("part-*")) for name in STAR_COLUMNS
    }


def test_refresh_completes_after_interruption_or_rebuild(
    spark, make_data, out_dir, monkeypatch
):
    rental_update = "1\t2022-01-01 00:00:00+00\t2\t1\t\\N\t1\t2022-02-01 00:00:00+00"
    data_dir = make_data(
        inventory=table("film_id", (10,), (20,)),
        rental=[{}],
        payment=[{"payment_id": 1}] * 2,
        extract_line=table(
            "file_name line", ("rental.csv", rental_update), ("stray.csv", "")
        ),
    )
    build.build_star(read_tables(spark, data_dir), VersionedFolder(spark, out_dir))
    before = list_published_files(out_dir)

    def interrupt(*args):
        raise KeyboardInterrupt

    def refresh() -> list[tuple]:
        return sorted(rows(jobs.refresh_warehouse(spark, data_dir, out_dir)))[-2:]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(build, "write_csv", interrupt)
        refresh()
    assert list_published_files(out_dir) == before

    expected = [("fact_payment", 2, 40, 2, 2), ("fact_rental", 1, 20, 1, 1)]
    assert refresh() == expected
    after = list_published_files(out_dir)
    assert {name for name in before if before[name] != after[name]} == {
        row[0] for row in expected
    }
    assert refresh() == expected and list_published_files(out_dir) == after
    quarantined_df = VersionedFolder(spark, out_dir).read("quarantine")
    assert rows(quarantined_df.select("line_id", "reason")) == [(2, "unknown_file")]

    build.build_star(read_tables(spark, data_dir), VersionedFolder(spark, out_dir))
    jobs.merge_fact_rental(spark, data_dir, out_dir)
    assert refresh() == expected
