"""Loading a landing folder of raw bar files into a new price table."""

import base64
import datetime
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq

from equilake.plans import prices
from equilake.plans.price_folder import load_price_folder
from equilake.session import run_dir

DAYS = ["2025-10-01T00:00:00.000Z", "2025-10-02"]


def _file(**changes) -> str:
    columns = {"date": DAYS, "open": [1, 2], "high": [1.5, 2.5], "low": [1, 2], "close": [1.25, float("nan")],
               "adjClose": [None, None], "volume": [100.0, None], "extra": ["x", "y"]} | changes
    buffer = io.BytesIO()
    pq.write_table(pa.table({k: v for k, v in columns.items() if v is not None}), buffer)
    return base64.b64encode(buffer.getvalue()).decode()


def test_folder_load(spark):
    # Made-up files, some of them corrupt on purpose.
    contents = [
        ("a/abc.parquet", _file()), ("b/abc.parquet", _file(date=DAYS[1:], open=[7], high=[7], low=[7], close=[7],
                                                           adjClose=[7.5], volume=[9], extra=None)),
        ("a/cut.parquet", _file()[:200]), ("a/text.parquet", base64.b64encode(b"not found").decode()),
        ("a/odd.parquet", "%%%"), ("a/empty.parquet", ""), ("a/lacks.parquet", _file(adjClose=None)),
        ("a/undated.parquet", _file(date=["2025-10-01", "2025-02-30"])), ("a/left.parquet.tmp", _file()),
    ]
    landed = datetime.datetime(2025, 11, 1)
    rows = [(i, path, landed + datetime.timedelta(hours=i), content) for i, (path, content) in enumerate(contents)]
    data, out = run_dir(spark, "folder-input"), run_dir(spark, "folder-output")
    spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, content string").write.parquet(
        os.path.join(data, "raw_files.parquet"))
    first, second = datetime.date(2025, 10, 1), datetime.date(2025, 10, 2)
    expected = [("ABC", first, 1.0, 1.5, 1.0, 1.25, None, 100), ("ABC", second, 7.0, 7.0, 7.0, 7.0, 7.5, 9)]
    for _ in range(2):
        assert sorted(map(tuple, load_price_folder(spark, data, out).collect())) == expected
    report = {r.ticker: r.error for r in spark.read.parquet(os.path.join(out, "load_report")).collect()}
    assert report.pop("ABC") is None
    assert set(report) == {"CUT", "TEXT", "ODD", "EMPTY", "LACKS", "UNDATED"} and all(report.values())
    assert {r["status"]: r["count"] for r in spark.read.parquet(os.path.join(out, "load_counts")).collect()} == {
        "loaded": 2, "error": 6}
    assert [r.date for r in prices.recent_prices(spark, out, "abc", 5).collect()] == [second, first]


def test_values_count_whatever_their_types(spark):
    day = datetime.datetime(2025, 10, 1, 5)
    files = [_file(date=[day, day + datetime.timedelta(days=1)], volume=["100.0", None], open=["1", "2"]),
             _file(date=[day.date(), datetime.date(2025, 10, 2)], volume=pa.array([None, None]))]
    data = run_dir(spark, "folder-input")
    spark.createDataFrame([(i, f"{name}.parquet", day, content) for i, (name, content) in enumerate(zip("ab", files, strict=True))],
                          "file_id long, path string, landed_at timestamp, content string").write.parquet(
        os.path.join(data, "raw_files.parquet"))
    first, second = datetime.date(2025, 10, 1), datetime.date(2025, 10, 2)
    rows = load_price_folder(spark, data).select("ticker", "dt", "open", "volume").collect()
    assert sorted(map(tuple, rows), key=str) == [("A", first, 1.0, 100), ("A", second, 2.0, None),
                                                 ("B", first, 1.0, None), ("B", second, 2.0, None)]


def test_folder_without_loadable_files(spark):
    data = run_dir(spark, "folder-input")
    spark.createDataFrame([], "file_id long, path string, landed_at timestamp, content string").write.parquet(
        os.path.join(data, "raw_files.parquet"))
    assert load_price_folder(spark, data).count() == 0
