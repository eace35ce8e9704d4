"""Data as it arrives: CSV deliveries and the drift of their fields."""

import csv
import datetime as dt

from tabflow.operators.drift import field_drift
from tabflow.plans.customers import import_customer_csv
from tabflow.sources.schemas import SUBSCRIBERS

# Texts made up for the test that a careless reader changes or splits.
ODD_TEXTS = ["a,b", 'say "x"', "line\nbreak", "cr\rlf\r\n", " outer ", "#hash", "é漢😀", "back\\slash", '"']


def _record(name, charge="70.35", at="2026-03-01 10:00:00.000001"):
    return [name, "Male", "0", *["No"] * 2, "5", *["No"] * 12, charge, " ", "Yes", at]


def test_csv_texts_stay_and_malformed_records_are_set_aside(spark, tmp_path):
    good = [_record(text) for text in ODD_TEXTS] + [_record("no charge", charge="")]
    bad = [_record("nan", "NaN"), _record("inf", "Infinity"), _record("word", "x1"), _record("time", at="soon"),
           _record("short")[:20], [*_record("long"), "more"]]
    folder = tmp_path / "delivery"
    folder.mkdir()
    for i, rows in enumerate((good, bad, [])):
        with open(folder / f"{i}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([SUBSCRIBERS.fieldNames(), *rows])
    out = import_customer_csv(spark, str(folder), str(tmp_path / "store"))
    assert out.schema == SUBSCRIBERS
    rows = {r.customerID: r for r in out.collect()}
    assert set(rows) == {r[0] for r in good}
    assert rows["no charge"].MonthlyCharges is None and rows["a,b"].MonthlyCharges == 70.35
    assert rows["a,b"].TotalCharges == " " and rows["a,b"].extracted_at == dt.datetime(2026, 3, 1, 10, 0, 0, 1)
    aside = spark.read.parquet(str(tmp_path / "store" / "quarantine")).collect()
    assert sorted(r.record for r in aside) == sorted(",".join(r) for r in bad)
    assert all(r.file.endswith("1.csv") for r in aside)


def _shares(values):
    return {v: values.count(v) / len(values) for v in set(values)}


def test_drift_matches_a_plain_comparison(spark):
    old = [(1.0, "a"), (1.0, "b"), (2.5, "a"), (None, "a"), (float("nan"), None), (9.0, "c")]
    new = [(m, x, y) for m, rows in {
        "jan": [(1.0, "a"), (3.0, "a"), (3.0, None)], "feb": [(50.0, "z")], "mar": [(None, "b")],
    }.items() for x, y in rows]
    out = field_drift(spark.createDataFrame(old, "x double, y string"),
                      spark.createDataFrame(new, "m string, x double, y string"), "m", ["x"], ["y"])
    got = {(r.m, r.feature): (r.n_rows, r.drift) for r in out.collect()}
    assert len(got) == 6
    xs = [x for x, _ in old if x is not None and x == x]
    ys = _shares([y for _, y in old if y is not None])
    for month in ("jan", "feb", "mar"):
        rows = [r for r in new if r[0] == month]
        mine = [r[1] for r in rows if r[1] is not None]
        far = max(abs(sum(v <= x for v in xs) / len(xs) - sum(v <= x for v in mine) / len(mine))
                  for x in xs + mine) if mine else None
        shares = _shares([r[2] for r in rows if r[2] is not None])
        moved = sum(abs(ys.get(v, 0) - shares.get(v, 0)) for v in {*ys, *shares}) / 2
        for feature, want in (("x", far), ("y", moved)):
            n, drift = got[month, feature]
            assert n == len(rows) and (drift is None if want is None else abs(drift - want) < 1e-12)
