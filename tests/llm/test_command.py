from reelwise.llm import __main__ as command


def test_job_writes_result_and_warc_files(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _: spark)
    command.main(["warc_round_trip", "--data", small, "--out", str(tmp_path)])
    pages = spark.read.parquet(f"{small}/pages.parquet")
    assert spark.read.parquet(str(tmp_path / "result")).count() == pages.count()
    assert list(tmp_path.glob("files/*.warc"))
