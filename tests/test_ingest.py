"""CSV delivery loading: parsing edge cases, round trip, idempotent reruns, interrupted runs and purge."""

import csv
import datetime as dt
import decimal
import io
import tempfile

from pyspark.sql import functions as F

from carewatch.plans import ingest as I
from carewatch.session import new_run_dir
from carewatch.sources import delivery as V
from carewatch.sources.raw import RawTables
from carewatch.sources.schemas import columns

FILES_SCHEMA = "file_path string, load_dt date, modified_time timestamp, size bigint, content binary"


def _files(spark, items):
    rows = [(p, dt.date.fromisoformat(d), dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, d, c in items]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _warehouse(spark):
    return I.RawWarehouse(spark, tempfile.mkdtemp(prefix="raw-wh-"))


# Made-up penalty file for the test: every NULL token, quoting, short and long rows, a bad byte.
PENALTIES = (
    b"ccn,provider_name,provider_address,city_town,state,zip_code,penalty_date,penalty_type,fine_amount,"
    b"payment_denial_start_date,payment_denial_length_in_days,location,processing_date\n"
    b'015009,"Oak, ""Main"" Home",1 Rd,TOWN,AL,00501,2024-02-30,Fine,abc,,,"1 Rd\nTOWN",2024-10-01\n'
    b"\n"
    b"  015010  ,NULL,null,NA,N/A,---,2024-03-01,Fine, 12.345 ,,,x,2024-10-01\n"
    b"015011,Caf\x92 Care,,,TX\n"
    b"015012,Extra,a,b,TX,1,2024-01-01,Payment Denial,,2024-01-02,7,loc,2024-10-01,extra1,extra2\n"
)

# Made-up claims file for the test: one record with a non-numeric score is rejected.
CLAIMS = (
    b"CCN,PROVIDER_NAME,PROVIDER_ADDRESS,CITY_TOWN,STATE,ZIP_CODE,MEASURE_CODE,MEASURE_DESCRIPTION,RESIDENT_TYPE,"
    b"ADJUSTED_SCORE,OBSERVED_SCORE,EXPECTED_SCORE,FOOTNOTE,USED,PERIOD,LOCATION,PROCESSING_DATE\n"
    b"015009,A,,,AL,,521,readmit,Short Stay,21.5,20,19,,Y,2024,,2024-13-01\n"
    b"015010,B,,,AL,,521,readmit,Short Stay,abc,20,19,,Y,2024,,2024-10-01\n"
    b"015011,C,,,AL,,2.5,readmit,Short Stay,1,2,3,,Y,2024,,2024-10-01\n"
)


def test_penalty_edge_cases(spark):
    files = _files(spark, [("landing/x/load_dt=2024-10-02/NH_Penalties_Oct2024.csv", "2024-10-02", PENALTIES)])
    rows, rejected = V.type_records(V.parse_records(files), "penalties")
    got = {r["ccn"]: r for r in rows.collect()}
    assert rejected.count() == 0
    assert set(got) == {"015009", "015010", "015011", "015012"}
    a = got["015009"]
    assert a["provider_name"] == 'Oak, "Main" Home'
    assert a["location"] == "1 Rd\nTOWN"
    assert a["penalty_date"] is None and a["fine_amount"] is None
    assert a["zip_code"] == "00501" and a["_load_id"] == "NH_Penalties_Oct2024.csv_1"
    b = got["015010"]
    assert [b[c] for c in ("provider_name", "provider_address", "city_town", "state", "zip_code")] == [None] * 5
    assert b["fine_amount"] == decimal.Decimal("12.35") and b["_load_id"] == "NH_Penalties_Oct2024.csv_2"
    c = got["015011"]
    assert c["provider_name"] == "Caf� Care" and c["state"] == "TX" and c["processing_date"] is None
    d = got["015012"]
    assert d["payment_denial_length_in_days"] == 7 and d["processing_date"] == dt.date(2024, 10, 1)
    assert {r["_source_file"] for r in got.values()} == {"landing/x/load_dt=2024-10-02/NH_Penalties_Oct2024.csv"}


def test_claims_strict_columns_are_quarantined(spark):
    path = "landing/x/load_dt=2024-10-02/NH_QualityMsr_Claims_Oct2024.csv"
    rows, rejected = V.type_records(V.parse_records(_files(spark, [(path, "2024-10-02", CLAIMS)])), "quality_claims")
    kept = rows.collect()
    assert [(r["ccn"], r["processing_date"], r["_load_id"]) for r in kept] == [
        ("015009", None, "NH_QualityMsr_Claims_Oct2024.csv_1")
    ]
    bad = sorted((r["record_number"], r["column_name"], r["raw_value"]) for r in rejected.collect())
    assert bad == [(2, "adjusted_score", "abc"), (3, "measure_code", "2.5")]


def test_routing_is_whole_path_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("a/load_dt=2024-01-01/NH_Penalties_x.csv",), ("a/load_dt=2024-01-01/nh_penalties_x.csv",),
         ("a/NH_Penalties_x.csv",), ("a/load_dt=2024-01-01/NH_Penalties_x.csv.bak",),
         ("a/load_dt=2024-01-01/FY_2024_SNF_VBP_Facility_Performance.csv",)],
        "file_path string",
    )
    got = [r[0] for r in df.select(V.route(F.col("file_path"))).collect()]
    assert got == ["penalties", None, None, None, "vbp_performance"]


def _to_csv(rows, cols) -> bytes:
    buf = io.StringIO(newline="")
    w = csv.writer(buf)
    w.writerow(cols)
    for r in rows:
        w.writerow(["" if r[c] is None else str(r[c]) for c in cols])
    return buf.getvalue().encode("utf-8")


def test_exact_round_trip(spark, small_root):
    loaded = I.load_raw_ownership(spark, small_root)
    cols = [n for n, _ in columns("ownership")]
    original = loaded.select(*cols).collect()
    files = _files(spark, [("l/load_dt=2024-10-02/NH_Ownership_rt.csv", "2024-10-02", _to_csv(original, cols))])
    again, rejected = V.type_records(V.parse_records(files), "ownership")
    assert rejected.count() == 0

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, again.select(*cols).collect())) == sorted(map(key, original))


def test_rerun_adds_nothing_and_history_counts(spark, small_root):
    wh = _warehouse(spark)
    files = RawTables(spark, small_root).csv_deliveries
    first = I.load_files(wh, files)
    n_rows = {t: wh.table(t).count() for t in ("penalties", "quality_claims", "ownership")}
    second = I.load_files(wh, files)
    assert second.count() == 0
    assert {t: wh.table(t).count() for t in n_rows} == n_rows
    hist = wh.history().collect()
    assert len(hist) == files.count() == len({r["file_path"] for r in hist})
    per_table = {}
    for r in first.collect():
        per_table[r["raw_table"]] = per_table.get(r["raw_table"], 0) + r["rows_loaded"]
    assert per_table == n_rows


def test_files_of_a_stopped_run_are_loaded_again_in_full(spark, small_root):
    wh = _warehouse(spark)
    files = RawTables(spark, small_root).csv_deliveries.where(F.col("file_path").contains("Penalties"))
    rows, _ = V.type_records(V.parse_records(files), "penalties")
    whole = rows.count()
    half = rows.limit(whole // 2).withColumn("run_id", F.lit("stopped"))
    half.write.partitionBy("run_id", "load_dt").parquet(wh.path("penalties"))  # some rows written, history not
    assert wh.table("penalties").count() == 0
    run = I.load_files(wh, files).collect()
    assert wh.table("penalties").count() == sum(r["rows_loaded"] for r in run) == whole
    assert all(r["rows_rejected"] is not None for r in run)
    assert I.load_files(wh, files).count() == 0


def test_a_replayed_delivery_leaves_the_tables_as_they_were(spark, mid_root):
    files = RawTables(spark, mid_root).csv_deliveries
    wh = I.RawWarehouse(spark, new_run_dir(spark, "replay-test"))

    def contents():
        tables = [wh.table(name).drop("_load_time") for name in I.DELIVERED_TABLES] + [wh.rejected()]
        return [sorted(map(str, df.collect())) for df in tables]

    I.load_files(wh, files, I.DELIVERED_TABLES)
    whole = contents()
    purged = wh.purge(I.PURGE_DATE)
    assert sum(purged.values()) > 0 and wh.purge(I.PURGE_DATE) == {}
    assert [len(x) for x in contents()[:3]] == [len(x) - purged.get(name, 0) for name, x in zip(I.DELIVERED_TABLES, whole[:3], strict=True)]
    again = I.load_files(wh, files, I.DELIVERED_TABLES).collect()
    assert all(I.PURGE_DATE in r["file_path"] for r in again) and sum(r["rows_loaded"] for r in again) == sum(purged.values())
    assert contents() == whole


# Made-up file for the test: columns shuffled, spaced and upper-cased, one unknown and one missing column.
BY_NAME = (
    b"Penalty Type,  CCN ,Fine-Amount,Provider Name,Extra Col\n"
    b"Fine,015009,100.50,Oak Home,zzz\n"
    b"Payment Denial,015010,,Elm Home,yyy\n"
)


def test_bind_by_header(spark):
    files = _files(spark, [("l/load_dt=2024-10-02/NH_Penalties_x.csv", "2024-10-02", BY_NAME)])
    bound = V.bind_by_header(V.parse_records(files, keep_header=True), "penalties")
    rows, rejected = V.type_records(bound, "penalties")
    got = {r["ccn"]: r for r in rows.collect()}
    assert rejected.count() == 0
    assert got["015009"]["fine_amount"] == decimal.Decimal("100.50") and got["015009"]["penalty_type"] == "Fine"
    assert got["015010"]["provider_name"] == "Elm Home" and got["015010"]["state"] is None
    assert got["015009"]["_load_id"] == "NH_Penalties_x.csv_1"


def test_bind_by_header_requires_the_key(spark):
    bad = b"provider name,state\nOak,AL\n"
    files = _files(spark, [("l/load_dt=2024-10-02/NH_Penalties_y.csv", "2024-10-02", bad)])
    try:
        V.bind_by_header(V.parse_records(files, keep_header=True), "penalties")
    except ValueError as exc:
        assert "NH_Penalties_y.csv" in str(exc)
    else:
        raise AssertionError("an unbound key column must fail the load")


def test_aliases_bind_renamed_headers(spark):
    renamed = b"Federal Provider Number,Penalty Type\n015009,Fine\n"
    files = _files(spark, [("l/load_dt=2024-10-02/NH_Penalties_z.csv", "2024-10-02", renamed)])
    bound = V.bind_by_header(V.parse_records(files, keep_header=True), "penalties",
                             aliases={"federal_provider_number": "ccn"})
    rows, _ = V.type_records(bound, "penalties")
    assert [(r["ccn"], r["penalty_type"]) for r in rows.collect()] == [("015009", "Fine")]


def test_manifest_lists_without_reading(spark):
    root = tempfile.mkdtemp(prefix="manifest-")
    for name, body in (("a.csv", b"x\n1\n"), ("b.csv", b"y\n2\n"), ("c.pdf", b"%PDF")):
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(body)
    got = {r["name"]: r["size"] for r in V.list_source_files(spark, root).collect()}
    assert got == {"a.csv": 4, "b.csv": 4}
    only = [r["name"] for r in V.list_source_files(spark, root, allowlist=("b.csv",)).collect()]
    assert only == ["b.csv"]


def test_null_tokens_lenient_casts_and_bad_rows(spark):
    # Made-up claims rows for the test, already split into text cells.
    cols = [n for n, _ in columns("quality_claims")]
    base = {c: None for c in cols}
    rows = [
        {**base, "ccn": " 015009 ", "measure_code": "521", "adjusted_score": "NA", "processing_date": "2024-02-30"},
        {**base, "ccn": "015010", "measure_code": "abc", "adjusted_score": "1.5", "provider_name": "---"},
    ]
    df = spark.createDataFrame([[r[c] for c in cols] for r in rows], ", ".join(f"{c} string" for c in cols))
    clean = V.normalize_nulls(df)
    good, bad = V.split_bad_rows(clean, "quality_claims")
    g = good.collect()
    assert [(r["ccn"], r["measure_code"], r["adjusted_score"], r["processing_date"]) for r in g] == [
        ("015009", 521, None, None)
    ]
    b = bad.collect()
    assert [(r["ccn"], r["_bad_column"], r["provider_name"]) for r in b] == [("015010", "measure_code", None)]
    lenient = V.cast_lenient(clean, "quality_claims").collect()
    assert [r["measure_code"] for r in lenient] == [521, None]
    lined = V.add_lineage(good, dt.datetime(2025, 1, 1), F.lit("x/load_dt=2025-01-01/f.csv"), F.lit(7)).first()
    assert lined["_load_id"] == "f.csv_7" and lined["_source_file"].endswith("f.csv")


def test_rejected_records_are_quarantined_per_table(spark):
    wh = _warehouse(spark)
    files = _files(spark, [
        ("l/load_dt=2024-10-02/NH_QualityMsr_Claims_q.csv", "2024-10-02", CLAIMS),
        ("l/load_dt=2024-10-02/NH_Penalties_q.csv", "2024-10-02", PENALTIES),
    ])
    run = {r["file_path"]: r for r in I.load_files(wh, files).collect()}
    assert run["l/load_dt=2024-10-02/NH_QualityMsr_Claims_q.csv"]["rows_rejected"] == 2
    assert run["l/load_dt=2024-10-02/NH_Penalties_q.csv"]["rows_loaded"] == 4
    bad = sorted((r["record_number"], r["column_name"]) for r in wh.rejected().collect())
    assert bad == [(2, "adjusted_score"), (3, "measure_code")]
