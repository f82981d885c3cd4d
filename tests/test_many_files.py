"""Tests that many small files and directories do not cause excessive overhead."""

from rosterdock.sources.csv_text import chunks_from_lines, read_lines, read_rows
from rosterdock.sources.files import HadoopFolder
from rosterdock.sources.warehouse import AUDIT
from rosterdock.streaming.ingest import ingest_folder
from tests.helpers import configured, csv_text


def test_stream_packs_small_files_into_one_partition(
    spark, warehouse, landing, checkpoint
):
    for i in range(70):
        (landing / f"acme_2026-03-02_{i}.csv").write_text(csv_text({}))
    partition_counts = []

    def read_rows_spy(lines_df, added_columns):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return read_rows(lines_df, added_columns)

    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        with configured(spark, {"spark.sql.files.openCostInBytes": "4m"}):
            spark.conf.unset("spark.sql.files.openCostInBytes")
            ingest_folder(warehouse, str(landing), checkpoint, to_rows=read_rows_spy)
    assert partition_counts == [1] and warehouse.read(AUDIT).count() == 70


def test_columns_are_renamed_once_per_file(spark, landing):
    (landing / "acme_2026-03-02.csv").write_text(csv_text({}, {}, {}))
    header_counts = []

    def rename_columns(headers_df):
        header_counts.append(headers_df.count())
        return headers_df.selectExpr("file_path", "header", "reverse(names) AS names")

    chunks_df = chunks_from_lines(read_lines(spark, [str(landing)]), rename_columns)
    assert (
        header_counts == [1] and chunks_df.filter("names[0] = 'plan_id'").count() == 4
    )


def test_find_matches_files_recursively(spark, landing):
    expected_paths = {
        "a.txt",
        "one/b.txt",
        "one/deep [1] 5%/c:d.txt",
        "two/only/folders/e.txt",
    }
    for name in (*expected_paths, "one/other.csv", "skipped.csv/f.txt"):
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(name)
    matches = list(HadoopFolder(spark, str(landing)).find("*[!v]"))
    assert sorted(f"{folder.plain_uri()}/{name}" for folder, name in matches) == sorted(
        f"file:{landing}/{name}" for name in expected_paths
    )
