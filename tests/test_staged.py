"""The tolerant landing-area loader against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import assert_same_rows, norm_rows, sf_dir, spark_rows
from starmart import schemas
from starmart.plans import feeds
from starmart.sources import staged as S
from starmart.sources.tables import read_table


def split_fields(line: str):
    """Fields of a CSV line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            j += 1
            if j < n and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            raw = line[i:] if j < 0 else line[i:j]
            if '"' in raw:
                return None
            fields.append(("u", raw))
            i = n if j < 0 else j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("u", ""))
            return fields


def convert(kind: str, value):
    """Typed value, or raise ValueError."""
    if value is None or kind == "text":
        return value
    if kind == "id":
        if not re.fullmatch(r"[+-]?\d+", value):
            raise ValueError
        v = int(value)
        if not -(1 << 63) <= v < (1 << 63):
            raise ValueError
        return v
    if kind == "date":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?", value)
        if not m:
            raise ValueError
        if m.group(4) and not (int(m.group(5)) < 24 and int(m.group(6)) < 60 and int(m.group(7)) < 60):
            raise ValueError
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", value):
        raise ValueError
    v = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal("100000000"):
        raise ValueError
    return v


def kind_of(data_type) -> str:
    if isinstance(data_type, T.LongType):
        return "id"
    if isinstance(data_type, T.DateType):
        return "date"
    if isinstance(data_type, T.DecimalType):
        return "money"
    return "text"


def python_load(rows, prefix, schema):
    accepted, rejected = [], []
    kinds = [kind_of(f.dataType) for f in schema.fields]
    for file_name, line_no, line, landed_at in rows:
        if not file_name.startswith(prefix) or line_no <= 1:
            continue
        key = (file_name, line_no, landed_at)
        if line == "":
            rejected.append(key)
            continue
        fields = split_fields(line)
        if fields is None:
            rejected.append(key)
            continue
        values = []
        for tag, raw in fields[:len(kinds)]:
            values.append(None if tag == "u" and raw in ("", "\\N") else raw)
        values += [None] * (len(kinds) - len(values))
        try:
            typed = [convert(k, v) for k, v in zip(kinds, values)]
        except (ValueError, OverflowError):
            rejected.append(key)
            continue
        accepted.append((*key, *typed))
    return accepted, rejected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(spark, request):
    df = read_table(spark, sf_dir(request.param), "staged_lines")
    return df, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("prefix,schema,load", [
    (S.INVOICE_PREFIX, schemas.INVOICE, S.load_staged_invoices),
    (S.CUSTOMER_PREFIX, schemas.CUSTOMER, S.load_staged_customers),
])
def test_load_matches_python_reading(landing, prefix, schema, load):
    df, rows = landing
    expected_ok, expected_bad = python_load(rows, prefix, schema)
    result = load(df)
    assert_same_rows(spark_rows(result.accepted), norm_rows(expected_ok))
    assert_same_rows(spark_rows(result.rejected.select(*S.LINEAGE)), norm_rows(expected_bad))
    data_lines = sum(1 for r in rows if r[0].startswith(prefix) and r[1] > 1)
    assert result.accepted.count() + result.rejected.count() == data_lines


def test_audit_counts_add_up(landing):
    df, rows = landing
    audit = feeds.staged_load_audit(df).collect()
    for r in audit:
        assert r.accepted + r.rejected == r.data_lines
    ok_inv, _ = python_load(rows, S.INVOICE_PREFIX, schemas.INVOICE)
    ok_cus, _ = python_load(rows, S.CUSTOMER_PREFIX, schemas.CUSTOMER)
    assert sum(r.accepted for r in audit) == len(ok_inv) + len(ok_cus)
    deliveries = {(r[0], r[3]) for r in rows if r[0].startswith(("invoices_", "customers_"))}
    assert {(r.file_name, r.landed_at) for r in audit} == deliveries


def test_late_rows_match_python(landing):
    df, rows = landing
    ok, _ = python_load(rows, S.INVOICE_PREFIX, schemas.INVOICE)
    expected = []
    for r in ok:
        file_date = dt.datetime.strptime(re.search(r"_(\d{8})\.csv$", r[0]).group(1), "%Y%m%d").date()
        if r[5] is not None and (file_date - r[5]).days >= 30:
            expected.append((r[0], r[1], r[2], r[3], r[5], file_date, (file_date - r[5]).days))
    assert_same_rows(spark_rows(feeds.late_feed_rows(df)), norm_rows(expected))


def test_peak_hours_match_python(landing):
    df, rows = landing
    first = {}
    for r in rows:
        if r[0].startswith("invoices_"):
            first[r[0]] = min(first.get(r[0], r[3]), r[3])
    kept = [r for r in rows if r[0].startswith("invoices_") and r[3] == first[r[0]]]
    ok, _ = python_load(kept, S.INVOICE_PREFIX, schemas.INVOICE)
    lines = {(r[0], r[1], r[3]): r[2] for r in kept}
    hours = {}
    for r in ok:
        raw = [None if t == "u" and v in ("", "\\N") else v for t, v in split_fields(lines[r[:3]])][2]
        m = re.fullmatch(r"\d{4}-\d{2}-\d{2} (\d{2}):\d{2}:\d{2}", raw or "")
        if m:
            n, s = hours.get(int(m.group(1)), (0, None))
            hours[int(m.group(1))] = (n + 1, s if r[11] is None else (s or 0) + r[11])
    expected = [(h, n, s) for h, (n, s) in hours.items()]
    assert_same_rows(spark_rows(feeds.peak_sales_hours(df)), norm_rows(expected))


def test_dirty_csv_file_loads_as_specified(spark, tmp_path):
    # Made-up rows exercising every parsing rule of the loader.
    text = "\n".join([
        "id,name,day,amount",
        "1,plain,2024-01-07,1.00",
        '2,"comma, inside",2024-01-07 13:45:00,1.005',
        '3,"say ""hi""",2024-01-07,3.00',
        "4,short",
        "5,long,2024-01-07,5.00,extra",
        "6,NULL,2024-01-07,6.00",
        "7,,2024-01-07,\\N",
        '8,"",2024-01-07,8.00',
        '9,"Žilina ",2024-01-07,9.00',
        "x,bad id,2024-01-07,1.00",
        "11,bad day,2024-13-40,1.00",
        "12,overflow,2024-01-07,123456789.00",
        "13,null text,2024-01-07,NULL",
        '14,"stray"quote,2024-01-07,1.00',
        "15,year only,2024,1.00",
    ]) + "\n"
    (tmp_path / "dirty.csv").write_text(text, encoding="utf-8")
    (tmp_path / "other.csv").write_text("id,name,day,amount\n99,ignored,2024-01-01,1\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("day", T.DateType()),
                           T.StructField("amount", T.DecimalType(10, 2))])
    result = S.load_csv(spark, str(tmp_path), ["dirty.csv"], schema)
    got = {r.id: r for r in result.accepted.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert got[2].name == "comma, inside" and got[2].amount == Decimal("1.01")
    assert got[2].day == dt.date(2024, 1, 7)
    assert got[3].name == 'say "hi"'
    assert got[4].day is None and got[4].amount is None
    assert got[6].name == "NULL"
    assert got[7].name is None and got[7].amount is None
    assert got[8].name == ""
    assert got[9].name == "Žilina "
    assert result.rejected.count() == 6
    with pytest.raises(Exception):
        S.load_csv(spark, str(tmp_path), ["missing.csv"], schema).accepted.count()


def test_rejected_lines_keep_text_and_reason(landing):
    df, _ = landing
    bad = S.load_staged_invoices(df).rejected
    assert bad.where(F.col("reason").isNull() | F.col("line").isNull()).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "empty", "bad_quoting", *[f"bad_{c}" for c in schemas.INVOICE.fieldNames()]}


def test_redelivered_files_and_delays(landing):
    df, rows = landing
    deliveries = {}
    for file_name, line_no, line, landed_at in rows:
        if file_name.startswith(("invoices_", "customers_")):
            deliveries.setdefault(file_name, {}).setdefault(landed_at, set()).add((line_no, line))
    expected = []
    for name, by_time in deliveries.items():
        if len(by_time) >= 2:
            contents = list(by_time.values())
            expected.append((name, len(by_time), min(by_time), max(by_time),
                             all(c == contents[0] for c in contents)))
    assert_same_rows(spark_rows(feeds.redelivered_files(df)), norm_rows(expected))
    delays = []
    for name, by_time in deliveries.items():
        fdate = dt.datetime.strptime(re.search(r"_(\d{8})\.csv$", name).group(1), "%Y%m%d").date()
        for when, lines in by_time.items():
            delays.append((name, when, "invoices" if name.startswith("invoices_") else "customers",
                           fdate, (when.date() - fdate).days, sum(1 for n, _ in lines if n > 1)))
    assert_same_rows(spark_rows(feeds.delivery_delays(df)), norm_rows(delays))


def test_fields_bind_by_position_and_nothing_is_trimmed(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DecimalType(10, 2))])
    long = "x" * 1_000_000
    lines = [",7,5.00", ",,", "1,b,5.00\r", '1,"b"\r,5.00', f'1,"{long}",5.00', "," * 100_000, '"1","a""b,",2']
    got = S.parse_lines(spark.createDataFrame([(x,) for x in lines], "line string"), schema, keep=()).collect()
    assert [(r["a"], r["b"], r["c"] and float(r["c"]), r["reason"]) for r in got] == [
        (None, "7", 5.0, None), (None, None, None, None), (1, "b", None, "bad_c"), (1, "b", 5.0, "bad_quoting"),
        (1, long, 5.0, None), (None, None, None, None), (1, 'a"b,', 2.0, None)]
