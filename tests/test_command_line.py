import pyarrow.parquet as pq
import pytest

from riskloom.__main__ import main
from riskloom.catalog import QUERIES
from riskloom.sources.store import Store


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_run_saves_outputs_and_result(spark, small_logs, tmp_path):
    output_dir = str(tmp_path / "outputs")
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "fit_target_encoder",
            small_logs,
            "--output-dir",
            output_dir,
            "--save",
            result_path,
        ]
    )
    (prior_row,) = Store(spark, output_dir).read("prior").collect()
    assert set(pq.read_table(result_path)["prior"].to_pylist()) == {prior_row.prior}


def test_run_rejects_output_dir_for_query_without_stored_outputs(small_logs, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "class_balance", small_logs, "--output-dir", str(tmp_path)])
