"""Large CSV files are cut at record boundaries by many tasks, as a whole-file reader would."""

import csv
import io
import random

import pytest

from retentionkit.session import session_settings
from retentionkit.sources.feeds import FEED_COLUMNS, read_feed_csv, write_feed_csv

FEED = "survey_responses_raw"


def made_up_rows(count, breaks):
    """Survey rows whose comments hold quotes, commas and up to 40 line breaks."""
    rng = random.Random(count)
    parts = ["fine", 'so "good"', "a,b", " x ", '""', "é🙂", *["\n"] * breaks]
    rows = []
    for i in range(count):
        comment = "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 40])))
        rows.append((f"r{i}", f"u{i % 7}", "01-02-2024", rng.choice(["7", "", None]), "3", "easy", comment))
    return rows


def as_landed(rows):
    return sorted((tuple(v or None for v in row) for row in rows), key=str)


@pytest.mark.parametrize("breaks", [0, 3, 30])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_split_files_equal_the_rows_written(spark, tmp_path, breaks, line_end, split_bytes):
    rows = made_up_rows(120, breaks)
    for part in range(2):
        text = io.StringIO(newline="")
        writer = csv.writer(text, lineterminator=line_end)
        writer.writerow(FEED_COLUMNS[FEED])
        writer.writerows(rows[part::2])
        (tmp_path / f"part{part}.csv").write_bytes(text.getvalue().encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes),
                                  "spark.sql.files.openCostInBytes": "10"}):
        got = read_feed_csv(spark, str(tmp_path), FEED).collect()
    assert sorted(map(tuple, got), key=str) == as_landed(rows)


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.createDataFrame(made_up_rows(4000, 10), ", ".join(f"{c} string" for c in FEED_COLUMNS[FEED]))
    write_feed_csv(rows.coalesce(1), str(tmp_path / "feed"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        found = read_feed_csv(spark, str(tmp_path / "feed"), FEED)
        assert found.rdd.getNumPartitions() > 8
        assert sorted(map(tuple, found.collect()), key=str) == as_landed(map(tuple, rows.collect()))


def test_short_files(spark, tmp_path):
    header = ",".join(reversed(FEED_COLUMNS[FEED]))
    for name, text in {"header.csv": header, "blank.csv": header + "\n\n\n", "open.csv": header + '\n"a\nb'}.items():
        (tmp_path / name).write_text(text)
    assert read_feed_csv(spark, str(tmp_path / "header.csv"), FEED).count() == 0
    assert read_feed_csv(spark, str(tmp_path / "blank.csv"), FEED).count() == 0
    # The quote is never closed: what follows it is one record.
    assert read_feed_csv(spark, str(tmp_path / "open.csv"), FEED).count() == 1
