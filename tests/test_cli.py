import pyarrow.parquet as pq

from opsfabric.__main__ import jobs, main


def test_cli_lists_and_runs_jobs(spark, small, tmp_path, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "cases.claims_journey" in listed and "ledger.ledger_prediction" in listed
    assert set(listed) == set(jobs())
    out = str(tmp_path / "count")
    main(["cases.global_count", small, out])
    rows = pq.read_table(out).to_pylist()
    assert len(rows) == 1 and rows[0]["audit_rows"] > 0
