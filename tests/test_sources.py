from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.sources import delimited, files, records, scratch, tables, versioned
from hitloom.sources.versioned import VersionedTable
from tests import builders
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = schemas.build_struct(key=schemas.TEXT, value=schemas.TEXT)


def pairs(spark, *rows):
    return builders.make_df(
        spark,
        (dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows),
        KEY_VALUE_SCHEMA,
    ).coalesce(1)


@pytest.fixture(params=["whole", "split"])
def any_split(request, monkeypatch, configure):
    if request.param == "split":
        monkeypatch.setattr(records, "LINES_PER_SLICE", 2)
        configure("spark.sql.files.openCostInBytes", 1)
        configure("spark.sql.files.minPartitionNum", 5)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, any_split):
    values = [
        None,
        "\x00",
        "a\x00b",
        chr(0xFEFF),
        "\n",
        "\r",
        "\r\n",
        ",",
        *builders.EDGE_CASE_STRINGS,
    ]
    source_df = pairs(spark, *((key, value) for key in values for value in values))
    delimited.write_csv(source_df, str(tmp_path / "pairs.csv"))
    assert_same_rows(
        tables.read_table(spark, str(tmp_path / "pairs.csv"), KEY_VALUE_SCHEMA),
        source_df,
    )


def test_external_csv_is_cast_to_schema(spark, tmp_path, any_split):
    path = tmp_path / "typed.csv"
    path.write_bytes(
        b"\xef\xbb\xbfid,spare,at,orders,flag\r\n007,x,2024-03-10 02:30:00+00:00,1.0,True\r\n"
    )
    schema = schemas.build_struct(
        flag=schemas.BOOLEAN, id=schemas.TEXT, at=schemas.TIMESTAMP, orders=schemas.LONG
    )
    assert tables.read_table(spark, str(path), schema).collect() == [
        (True, "007", datetime(2024, 3, 10, 2, 30), 1)
    ]


def test_read_csv_handles_bare_quotes_missing_fields_and_multiline_values(
    spark, tmp_path, any_split
):
    (tmp_path / "_odd.csv").write_text(
        'key,value\na,15" laptop\nb\n\nc,"x\n\n""y"",\n"\n",\n",13" or 14"\ne,12"\n'
    )
    assert dict(delimited.read_csv(spark, str(tmp_path / "_odd.csv")).collect()) == {
        "a": '15" laptop',
        "b": None,
        "c": 'x\n\n"y",\n',
        ",\n": '13" or 14"',
        "e": '12"',
    }


@pytest.mark.parametrize(
    ("torn", "problem"),
    [
        ('b,"open\nc,d', "Unclosed quote"),
        ('b,"open\nc,"d"', "Unclosed quote"),
        ('b,"half"closed\nc,d', "Broken quoting"),
        ("b,one,too many\nc,d", "More fields than in the header"),
    ],
)
def test_malformed_record_error_reports_file_and_line(
    spark, tmp_path, any_split, torn, problem
):
    # The malformed records are synthetic.
    (tmp_path / "torn.csv").write_text(f'key,value\na,"two\nlines"\n{torn}\n')
    with pytest.raises(PySparkException, match=f"{problem} in line 4 of torn.csv"):
        delimited.read_csv(spark, str(tmp_path / "torn.csv")).count()


def test_invalid_timestamp_raises_unless_lenient(spark, tmp_path):
    path = tmp_path / "times.csv"
    path.write_text("id,at\n1,soon\n2,\n")
    schema = schemas.build_struct(at=schemas.TIMESTAMP)
    with pytest.raises(PySparkException, match="Bad timestamp_ntz in at: soon"):
        tables.read_table(spark, str(path), schema).collect()
    assert tables.read_table(spark, str(path), schema, lenient=True).collect() == [
        (None,),
        (None,),
    ]


def test_read_table_reports_missing_path_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        tables.read_table(spark, str(tmp_path / "nowhere"), KEY_VALUE_SCHEMA)
    path = builders.write_rows(tmp_path / "pairs.parquet", [], KEY_VALUE_SCHEMA)
    with pytest.raises(
        ValueError, match="entity_id, model, predicted_probability, split, target"
    ):
        tables.read_table(spark, path, schemas.SCORES)


def test_find_export_requires_exactly_one_csv(spark, tmp_path):
    for name in (".hidden.csv", "notes.txt"):
        (tmp_path / name).touch()
    with pytest.raises(FileNotFoundError, match="found: .hidden.csv, notes.txt"):
        delimited.find_export(spark, str(tmp_path))
    (tmp_path / "a.csv").touch()
    assert delimited.find_export(spark, str(tmp_path)) == str(tmp_path / "a.csv")
    (tmp_path / "b.csv").touch()
    with pytest.raises(ValueError, match="found: a.csv, b.csv"):
        delimited.find_export(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    contents = {
        "big +1%[a].csv": [f"line {n}" * (n % 3) for n in range(1, 401)],
        "small.csv": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    expected = [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(tables.read_landing(spark, str(tmp_path)).collect()) == expected


def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    assert table.read() is None
    table.replace(pairs(spark, ("a", "0"), ("b", "0"), ("c", "0"), (None, "0")), 0)
    table.upsert(pairs(spark, ("a", "1"), ("d", "1"), (None, "1")), 1)
    table.upsert(
        pairs(spark, ("a", None), ("b", "gone"), ("d", "gone")),
        2,
        delete_if=col("value") == "gone",
    )
    assert dict(
        tables.read_table(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()
    ) == {"a": None, "c": "0", None: "1"}
    assert dict(table.read(before=2).collect()) == {
        "a": "1",
        "b": "0",
        "c": "0",
        "d": "1",
        None: "1",
    }


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", "0")), 0)
    builders.write_rows(
        tmp_path / "0000000001-changes" / "part-0.parquet",
        [{"key": "torn"}],
        KEY_VALUE_SCHEMA,
    )
    assert table.read().collect() == [("a", "0")]
    table.upsert(pairs(spark, ("b", "1")), table.next_version())
    assert sorted(table.read().collect()) == [("a", "0"), ("b", "1")]


@pytest.mark.parametrize("keys", [["key"], []])
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(versioned, "_MIN_CHANGES_TO_COMPACT", 3)
    table = VersionedTable(spark, str(tmp_path), keys)
    rows = [(str(version % 2), str(version)) for version in range(5)]
    for version in (0, 1, 2, 3, 3, 4):
        table.upsert(pairs(spark, rows[version]), version)
    assert list(tmp_path.glob("*-full"))
    assert sorted(table.read().collect()) == sorted(rows[-2:] if keys else rows)


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(pairs(spark, ("a", "0")), 0)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(1, 5):
        table.replace(pairs(spark, ("a", str(version))), version)
    assert sorted(
        int(version_dir.name[:10]) for version_dir in tmp_path.glob("*-full")
    ) == [0, 3, 4]
    assert table.read(before=4).collect() == [("a", "3")]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(scratch.scratch_path(spark, "x")).is_relative_to(
        spark.conf.get(scratch.CHECKPOINT_SETTING)
    )


def test_scratch_cleanup_removes_only_files_created_in_context(spark):
    outer_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.removed_afterwards(spark):
        [inner_file] = scratch.materialize(
            spark.range(3).coalesce(1), "inner"
        ).inputFiles()
    assert not files.exists(spark, inner_file) and outer_df.count() == 3


def test_scratch_cleanup_can_be_limited_to_current_thread(spark):
    with scratch.removed_afterwards(spark, all_threads=False), ThreadPoolExecutor(
        1
    ) as pool:
        other_thread_df = pool.submit(
            scratch.materialize, spark.range(3), "theirs"
        ).result()
        [current_thread_file] = scratch.materialize(
            spark.range(3).coalesce(1), "mine"
        ).inputFiles()
    assert not files.exists(spark, current_thread_file) and other_thread_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
