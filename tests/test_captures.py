"""Tests for reading and ingesting capture files, using synthetic valid and malformed lines."""

from contextlib import suppress
from pathlib import Path

import pytest

from tests.builders import stopped_before
from weirwatch.plans.flows import read_vectors
from weirwatch.session import create_local_df, session_settings
from weirwatch.sources import captures, store
from weirwatch.streaming.ingest import ingest_captures

FILES = {
    "a b+%.csv": (
        b"\n\n x, y, x, Label\r\n1,2,3, DDoS \r\n\r\n"
        b"inf,,#ERR,Web \x96 XSS\r\n1,2,3,4,5\r\n4\r\n"
    ),
    "b.csv": b"\xef\xbb\xbfLABEL,z,y\nBENIGN,99999999999999999999,7",
    "header.csv": b"only\n",
    "blank.csv": b"\n\n",
    "empty.csv": b"",
    "notes.txt": b"q\n1\n",
    "C.CSV": b"q\n1\n",
    "day=1/d.csv": b"q\n1\n",
}


def write(folder: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)
    return folder


@pytest.fixture
def raw_dir(folder):
    return write(f"{folder}/raw [1]", FILES)


def test_scan_aligns_columns_by_name_and_reports_lines_with_extra_cells(
    spark, raw_dir, folder
):
    aligned_df = captures.scan_captures(spark, raw_dir, f"{folder}/report")
    column_names = aligned_df.schema["cells"].metadata["names"]
    assert column_names == ["LABEL", "Label", "only", "x", "x.1", "y", "z"]
    assert sorted(aligned_df.collect()) == [
        ("a b+%.csv", 3, [None, " DDoS ", None, "1", "3", "2", None]),
        ("a b+%.csv", 5, [None, "Web \ufffd XSS", None, "inf", "#ERR", None, None]),
        ("a b+%.csv", 7, [None, None, None, "4", None, None, None]),
        ("b.csv", 1, ["BENIGN", None, None, None, None, "7", "99999999999999999999"]),
    ]
    rejected_rows = store.read_table(spark, f"{folder}/report").collect()
    assert rejected_rows == [("a b+%.csv", 6, "1,2,3,4,5", "surplus_cells")]


def test_type_inference_uses_all_lines(spark, raw_dir):
    types_df = captures.read_captures(spark, raw_dir).inferred_types()
    assert [row[2:] for row in sorted(types_df.collect())] == [
        *[(0, 0, "double"), (2, 0, "double"), (1, 1, "string"), (1, 2, "string")],
        *[(0, 1, "string"), (0, 0, "double"), (0, 0, "bigint")],
        (0, 0, "string"),
    ]


def test_read_vectors_matches_label_column_case_insensitively(spark, raw_dir):
    feature_names = captures.read_captures(spark, raw_dir).column_names(
        with_labels=False
    )
    vectors_df = read_vectors(spark, raw_dir, feature_names)
    assert feature_names == ["x", "y", "x.1", "z", "only"]
    assert {row.label: row.features for row in vectors_df.collect()} == {
        "DDoS": [1.0, 2.0, 3.0, None, None],
        "Web \ufffd XSS": [None] * 5,
        None: [4.0, None, None, None, None],
        "BENIGN": [None, 7.0, None, 1e20, None],
    }


@pytest.mark.parametrize("broadcast_splits", [0, 1_000])
def test_line_numbers_are_preserved_across_input_splits(
    spark, folder, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(captures, "_MAX_BROADCAST_SPLITS", broadcast_splits)
    text = "\n" * 700 + "n\n" + "".join(f"{number}\n" for number in range(701, 1_500))
    write(folder, {"long.csv": text.encode()})
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, small_split_conf):
        capture_data = captures.read_captures(spark, folder)
    # With the settings restored, Spark would split the file differently, as after executor loss.
    rows = capture_data.aligned(["n"]).collect()
    assert sorted(rows) == [("long.csv", n, [str(n)]) for n in range(701, 1_500)]


def test_missing_csv_files_or_label_column_raise_clear_errors(spark, folder):
    with pytest.raises(FileNotFoundError, match=r"no \*.csv file"):
        captures.read_captures(spark, write(folder, {"C.CSV": b"x\n1\n"}))
    with pytest.raises(ValueError, match="label column"):
        captures.read_captures(spark, write(folder, {"a.csv": b"x\n1\n"})).vectors(
            ["x"]
        )


def test_duplicate_headers_get_suffixed_names_and_unique_keys(spark):
    header_df = create_local_df(
        spark, [("x, LABEL\u00a0,x ,x.1,label",)], "header_line string"
    )
    header = captures.with_header_columns(header_df).first()
    assert header["names"] == ["x", "LABEL", "x.1", "x.1", "label"]
    assert (header["label_no"], header["keys"]) == (1, ["x", "x.1", "x.1#1", "label"])


def test_reads_files_that_spark_treats_as_hidden(spark, folder):
    raw_dir, fingerprints = f"{folder}/raw [1]", []
    for count, name in enumerate(["_a +%.csv", "b.csv", ".c.csv"], start=1):
        write(raw_dir, {name: b"x,label\n1,calm\n", "_d.csv/e.csv": b"x\n1\n"})
        assert captures.read_captures(spark, raw_dir).aligned(["x"]).count() == count
        loaded_files = ingest_captures(spark, raw_dir, f"{folder}/out").collect()
        assert len(loaded_files) == count and (name, 1, 0, 1, 1) in loaded_files
        assert captures.fingerprint(spark, raw_dir) not in fingerprints
        fingerprints.append(captures.fingerprint(spark, raw_dir))


def test_batch_with_only_nested_files_loads_nothing(spark, folder):
    raw_dir = write(f"{folder}/raw", {"old/a.csv": b"x\n1\n"})
    assert ingest_captures(spark, raw_dir, f"{folder}/out").isEmpty()


def test_data_lines_are_not_checkpointed(spark, folder):
    marker = b"31415926535897932384"
    raw_dir = write(
        f"{folder}/raw", {"a.csv": b"x,label\n" + (marker + b",calm\n") * 50}
    )
    assert captures.read_captures(spark, raw_dir).columns().count() == 2
    assert ingest_captures(spark, raw_dir, f"{folder}/out").first().loaded_rows == 50
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    for part_file in checkpoint_dir.glob("rdd-*/part-*"):
        with suppress(FileNotFoundError):
            assert marker not in part_file.read_bytes()


def test_ingest_loads_each_file_exactly_once_across_restart(spark, raw_dir, folder):
    out_dir = f"{folder}/out"
    with stopped_before("/files/"):
        ingest_captures(spark, raw_dir, out_dir)
    write(raw_dir, {"later.csv": b"new,label\n5,Bot\n5,Bot\n"})
    assert sorted(ingest_captures(spark, raw_dir, out_dir).collect()) == [
        ("a b+%.csv", 3, 1, 2, 4),
        ("b.csv", 1, 0, 1, 2),
        ("header.csv", 0, 0, 0, 0),
        ("later.csv", 2, 0, 2, 2),
    ]
    flows_df = store.read_table(spark, f"{out_dir}/flows")
    assert flows_df.filter("label = 'DDoS'").first().features == {
        "x": 1.0,
        "y": 2.0,
        "x.1": 3.0,
    }
    ingested_df, raw_df = (
        read_vectors(spark, path, ["y", "new"])
        for path in (f"{out_dir}/flows", raw_dir)
    )
    assert sorted(ingested_df.collect()) == sorted(raw_df.collect())
