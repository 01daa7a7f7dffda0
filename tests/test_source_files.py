"""Landing and loading of source files, against a walk through all versions in order."""

import csv
import datetime as dt
import hashlib
import io
import os
import re

import pytest

from carewatch.plans.landing import LandingArea
from carewatch.session import local_path, new_run_dir
from carewatch.sources.raw import read_table
from carewatch.streaming import exports as X


def versions(spark, root):
    rows = read_table(spark, root, "source_files").collect()
    return sorted((r for r in rows if r.mime_type == "text/csv"), key=lambda r: (r.modified_time, r.version_id))


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_landed_files_are_those_of_the_last_versions(spark, request, which):
    root = request.getfixturevalue(which)
    last, files, landed = {}, {}, 0
    for r in versions(spark, root):
        if last.get((r.folder_id, r.name)) != r.modified_time:
            last[r.folder_id, r.name] = r.modified_time
            files[f"{r.folder_id}/load_dt={r.modified_time.astimezone(dt.timezone.utc):%Y-%m-%d}/{r.name}"] = r
            landed += 1
    area = LandingArea(spark, new_run_dir(spark, "landing-test"))
    source = read_table(spark, root, "source_files")
    assert area.land(source) == landed > 0
    out = {r.landing_key: r for r in area.landed().collect()}
    assert out.keys() == files.keys()
    for key, r in files.items():
        digest = hashlib.md5(r.content).hexdigest()
        matches = None if r.md5_checksum is None else r.md5_checksum.lower() == digest
        assert tuple(out[key])[1:] == (r.version_id, len(r.content), digest, matches)
        with open(os.path.join(local_path(area.root), "files", key), "rb") as file:
            assert file.read() == bytes(r.content)
    assert area.land(source) == 0 and area.ledger().count() == landed
    assert {(r.folder_id, r.name): r.modified_time for r in area.checkpoint().collect()} == last
    assert sorted((r.status, r.files_processed) for r in area.runs().collect()) == [("SUCCESS", 0), ("SUCCESS", landed)]


def named_cells(content):
    records = [r for r in csv.reader(io.StringIO(bytes(content).decode("utf-8", "replace"), newline="")) if any(c.strip() for c in r) or len(r) > 1]
    header = [re.sub("[^a-z0-9]+", "_", c.strip().lower()).strip("_") for c in records[0]]
    for n, record in enumerate(records[1:], 1):
        cells = {name: cell.strip(" ") for name, cell in reversed(list(zip(header, record, strict=False)))}
        yield n, {k: None if v in ("NULL", "null", "", "NA", "N/A", "---") else v for k, v in cells.items()}


def test_exports_bind_by_name_across_a_restart(spark, mid_root, tmp_path):
    rows = [r for r in versions(spark, mid_root) if re.fullmatch(r"NH_ProviderInfo.*\.csv", r.name)]
    expected = {f"{r.version_id}_{n}": cells for r in rows for n, cells in named_cells(r.content)}
    source, target, table = str(tmp_path / "arrivals"), str(tmp_path / "table"), read_table(spark, mid_root, "source_files")

    def run():
        X.export_stream(spark.readStream.schema(table.schema).parquet(source), target, str(tmp_path / "checkpoint")).awaitTermination()

    half = rows[len(rows) // 2].modified_time
    table.where(table.modified_time < half).write.parquet(source)
    run()
    table.where(table.modified_time >= half).write.mode("append").parquet(source)
    run()
    X.load_exports(table, target)  # a replayed batch
    out = X.loaded_exports(spark, target).collect()
    assert len(out) == len(expected) and {r._load_id for r in out} == expected.keys()
    for r in out:
        cells = expected[r._load_id]
        for name in ("ccn", "provider_name", "city_town", "ownership_type", "zip_code"):
            assert r[name] == cells.get(name)
        beds = cells.get("number_of_certified_beds")
        assert r.number_of_certified_beds == (int(beds) if beds and re.fullmatch(r"\d+", beds) else None)
        assert f"/load_dt={r.load_dt}/" in r._source_file
    assert any("city_town" in c for c in expected.values())
