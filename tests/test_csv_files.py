"""CSV files with differing headers as one table, on made-up files."""

import pytest

from formline.sources.csv_files import read_csv_files

COLUMNS = {"Season": "string", "Week": "int", "Home": "string", "Goals": "double"}
FILES = {"b/two words.csv": 'Week,Season,Home,Other\n5.0,s1,"A, ""B"" C",x\n\n,, padded ,\n5.5,s1,,\n', "a/1.csv": "Home,Season\nX,s2\nX,s2\n",
         "b/1.csv": "\ufeffSeason,Goals,Goals\r\ns3,2.0,9\r\ns3,NaN,\r\ns3,many,1\r\n", "c/empty.csv": ""}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root = tmp_path_factory.mktemp("stored files")
    for name, text in FILES.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text(text, newline="")
    return str(root)


def rows(df):
    return [tuple(r) for r in df.orderBy("file_no", "line_no").collect()]


def test_columns_are_matched_by_name_and_lines_keep_their_numbers(spark, root):
    assert rows(read_csv_files(spark, root, COLUMNS, pattern="*/*.csv")) == [
        (1, "a/1.csv", 2, "s2", None, "X", None), (1, "a/1.csv", 3, "s2", None, "X", None),
        (2, "b/1.csv", 2, "s3", None, None, 2.0), (2, "b/1.csv", 3, "s3", None, None, None), (2, "b/1.csv", 4, "s3", None, None, None),
        (3, "b/two words.csv", 2, "s1", 5, 'A, "B" C', None), (3, "b/two words.csv", 4, None, None, " padded ", None),
        (3, "b/two words.csv", 5, "s1", None, None, None)]


def test_listed_files_keep_their_order_even_twice(spark, root):
    got = rows(read_csv_files(spark, "file:" + root, COLUMNS, files=["b/1.csv", "a/1.csv", "b/1.csv"]))
    assert [r[:3] for r in got] == [(1, "b/1.csv", 2), (1, "b/1.csv", 3), (1, "b/1.csv", 4), (2, "a/1.csv", 2), (2, "a/1.csv", 3),
                                    (3, "b/1.csv", 2), (3, "b/1.csv", 3), (3, "b/1.csv", 4)]


def test_a_file_read_in_many_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("Home,Week,Season\n" + "".join(f"team {k},{k},s\n" for k in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_csv_files(spark, str(tmp_path), COLUMNS, pattern="*.csv")
        assert df.where("line_no = Week + 2 and Home = concat('team ', Week)").count() == df.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_failures(spark, root):
    with pytest.raises(ValueError, match="list of files or a pattern"):
        read_csv_files(spark, root, COLUMNS)
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, root, COLUMNS, pattern="none/*.csv")
    with pytest.raises(ValueError, match="no file has a column Venue"):
        read_csv_files(spark, root, COLUMNS, pattern="*/*.csv", required=["Venue"])
