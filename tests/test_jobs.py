"""Jobs whose result no SQL states, checked against plain-Python versions
computed from the same input rows (small and odd tables)."""

import csv
import datetime as dt
import hashlib
import io
import json
from collections import Counter

import pytest

from ledgerline.jobs import analyses, checks, columns, feeds, tables
from ledgerline.plans.dataset import Dataset
from ledgerline.schemas import CUSTOMER_COLUMNS
from ledgerline.sources import tables as T


@pytest.fixture(params=["small", "odd"])
def folder(request, folder_small, folder_odd):
    return folder_small if request.param == "small" else folder_odd


def _py_json(row) -> str:
    values = {}
    for c in CUSTOMER_COLUMNS:
        v = row[c]
        values[c] = v.isoformat() if isinstance(v, dt.date) else v
    return json.dumps(values, ensure_ascii=False, separators=(",", ":"))


def test_row_to_json_writes_every_field(spark, folder):
    got = Counter(tuple(r) for r in columns.row_to_json(spark, folder).collect())
    rows = T.customer_master(spark, folder).collect()
    assert got == Counter((r["customer_id"], _py_json(r)) for r in rows)


def test_sort_by_row_hash_orders_by_digest_of_the_row_text(spark, folder):
    got = columns.sort_by_row_hash(spark, folder).collect()
    hashes = [r["row_hash"] for r in got]
    assert hashes == sorted(hashes)
    assert all(r["row_hash"] == hashlib.md5(_py_json(r).encode()).hexdigest() for r in got)
    master = Counter(tuple(r) for r in T.customer_master(spark, folder).collect())
    assert Counter(tuple(r)[:-1] for r in got) == master


def test_dataset_lifecycle_leaves_nothing(spark, folder):
    got = [tuple(r) for r in tables.dataset_lifecycle(spark, folder).collect()]
    assert got == [("created", True, 0), ("loaded", True, 2), ("dropped", False, 0)]


def test_backup_clean_drops_every_backup(spark, folder):
    got = sorted(tuple(r) for r in tables.backup_clean(spark, folder).collect())
    assert got == sorted((f"{t}_bak", True, False) for t in ("customers", "products", "sales", "joined_sales"))


def _py_customer(fields):
    def text(v):
        return None if v == "" else v

    flag = {"true": True, "false": False}.get(fields[5].lower()) if fields[5] else None
    day = dt.date.fromisoformat(fields[2]) if fields[2] else None
    return (int(fields[0]) if fields[0] else None, text(fields[1]), day, text(fields[3]), text(fields[4]), flag)


def test_load_customer_csv_parses_every_body_line(spark, folder):
    lines = T.customer_csv_lines(spark, folder).collect()
    expected = Counter(
        _py_customer(next(csv.reader(io.StringIO(r["line"])))) for r in lines if r["line_no"] > 1
    )
    got = Counter(tuple(r) for r in tables.load_customer_csv(spark, folder).collect())
    assert got == expected


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _refuse(constant):
    raise ValueError(constant)


def _parse(line):
    try:
        return json.loads(line, object_pairs_hook=_no_repeats, parse_constant=_refuse)
    except ValueError:
        return ValueError


def _is_int(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _py_outcome(line):
    record = _parse(line)
    if record is ValueError or not isinstance(record, dict):
        return "malformed"
    if record.get("payload") is None:
        return "no_payload"
    p = record["payload"]
    if not isinstance(p, dict):
        return "violation"
    bad = "order_id" not in p or not _is_int(p["order_id"])
    for key in ("customer_id", "product_id", "quantity", "revenue"):
        v = p.get(key)
        bad |= key in p and v is not None and not _is_int(v)
        bad |= key in ("quantity", "revenue") and _is_num(v) and v < 0
    bad |= p.get("is_proper") is not None and not isinstance(p["is_proper"], bool)
    bad |= p.get("date_time") is not None and not isinstance(p["date_time"], str)
    bad |= p.get("log_source") is not None and p["log_source"] not in ("online", "in_store")
    return "violation" if bad else "valid"


def test_validate_payloads_equals_a_line_by_line_check(spark, folder):
    lines = T.sale_feed_lines(spark, folder).collect()
    expected = Counter((r["feed_file"], r["line_no"], _py_outcome(r["line"])) for r in lines)
    got = Counter(
        (r["feed_file"], r["line_no"], r["outcome"]) for r in feeds.validate_payloads(spark, folder).collect()
    )
    assert got == expected


def test_required_columns_counts_missing_envelope_keys(spark, folder):
    records = [_parse(r["line"]) for r in T.sale_feed_lines(spark, folder).collect()]
    objects = [r for r in records if isinstance(r, dict)]
    expected = {c: sum(1 for r in objects if r.get(c) is None) for c in ("order_id", "date_time", "payload")}
    assert dict(tuple(r) for r in feeds.required_columns(spark, folder).collect()) == expected


def test_golden_cases_of_the_dataset(spark, folder):
    got = {r["case_name"]: r["status"] for r in checks.golden_test_run(spark, folder).collect()}
    first = [r for r in T.customer_master(spark, folder).collect() if r.customer_id == 1]
    profile = [(r.birthday, r.prefecture, r.is_premium) for r in first]
    same = {
        "customer_1_name": [r.customer_name for r in first] == ["森川 葵"],
        "customer_1_profile": profile == [(dt.date(1980, 5, 5), "東京都", True)],
        "joined_sales_without_product": True,
    }
    assert got == {name: "match" if ok else "mismatch" for name, ok in same.items()}


def _in_order(rows, *keys):
    """Whether rows follow the keys; numbers named after '-' fall. NULLs come
    first where values rise and last where they fall."""

    def key(row):
        falling = [k.startswith("-") for k in keys]
        values = [row[k.lstrip("-")] for k in keys]
        return [
            (v is None, -v if v is not None else 0) if down else (v is not None, v if v is not None else 0)
            for v, down in zip(values, falling, strict=True)
        ]

    keyed = [key(r) for r in rows]
    return len(rows) > 1 and keyed == sorted(keyed)


def test_ordered_jobs_keep_their_order(spark, folder):
    assert _in_order(columns.sort_descending(spark, folder).collect(), "-cost")
    assert _in_order(analyses.sales_detail(spark, folder).collect(), "-naive_revenue", "order_id")
    assert _in_order(analyses.top_products_by_segment(spark, folder).collect(), "-total_revenue", "product_id")
    assert _in_order(analyses.category_sales_by_date(spark, folder).collect(), "sales_date", "product_category")
    assert _in_order(columns.sort_ascending(spark, folder).collect(), "prefecture", "customer_id")


def test_sales_files_are_sorted_by_day_and_order(spark, folder):
    ds = Dataset.fresh(spark)
    ds.replace("sales", T.sale_records(spark, folder))
    rows = ds.raw("sales").select("sale_day", "order_id", "_metadata.file_path", "_metadata.row_index").collect()
    files = {}
    for r in sorted(rows, key=lambda r: r.row_index):
        files.setdefault(r.file_path, []).append((r.sale_day, r.order_id))
    assert all(f == sorted(f) for f in files.values()) and len(files) > 1


def test_feed_refresh_equals_category_sales_over_sales_and_accepted_feed(spark, folder):
    from pyspark.sql import functions as F

    from ledgerline.operators import analyses as A
    from ledgerline.operators import sales as S

    accepted = feeds.validated_feed_load(spark, folder).withColumn("source_file", F.lit("feed"))
    sales = T.sale_records(spark, folder).unionByName(accepted)
    expected = A.category_sales_by_date(
        S.joined_sales(sales, T.customer_master(spark, folder), T.product_master(spark, folder))
    )
    got = feeds.feed_refresh(spark, folder)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]
