import pytest

from ordermart.cli import main
from ordermart.feeds import PAYMENTS
from ordermart.jobs.staging import InvalidRowsError
from ordermart.registry import QUERIES
from tests.shops import (
    SAMPLE_SHOP,
    generate_dirty_shop,
    write_csv_files,
    write_raw_file,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_to_query_end_to_end(spark, tmp_path, capsys):
    landing_dir = write_csv_files(tmp_path / "drop", SAMPLE_SHOP)
    lake_dir = str(tmp_path / "lake")
    (tmp_path / "drop" / "sellers.csv").rename(tmp_path / "drop" / "vendors.csv")
    main(["ingest", landing_dir, lake_dir, "--alias", "vendors=sellers"])
    main(["daily", lake_dir, lake_dir, "--mode", "strict", "--retries", "0"])
    assert "|order_documents           |5        |304.00|" in capsys.readouterr().out

    main(["sql", lake_dir, "SELECT max(city) AS city FROM dim_sellers"])
    assert "curitiba" in capsys.readouterr().out

    main(
        ["query", "top_n_categories", lake_dir, "n=1", "--save", str(tmp_path / "top")]
    )
    assert rows(spark.read.parquet(str(tmp_path / "top")), "category") == [("books",)]

    main(["unused", lake_dir])
    assert capsys.readouterr().out == ""


def test_strict_mode_raises_on_invalid_rows(messy, tmp_path):
    with pytest.raises(InvalidRowsError):
        main(["daily", messy, str(tmp_path), "--mode", "strict", "--retries", "0"])


def test_stream_processes_available_files_and_terminates(messy_lake, tmp_path):
    source_dir = tmp_path / "raw_order_payments.parquet"
    write_raw_file(source_dir / "0.parquet", PAYMENTS, generate_dirty_shop()[PAYMENTS])
    main(
        [
            "stream",
            "revenue",
            str(tmp_path),
            f"{tmp_path}/out",
            "--warehouse",
            messy_lake.root,
        ]
    )
    assert list(tmp_path.glob("out/revenue_by_state/*/part-*"))


def test_copy_and_publish_over_jdbc(corner_lake, tmp_path, capsys):
    (tmp_path / "properties").write_text("create=true\n")
    url = f"jdbc:derby:{tmp_path}/db"
    main(["copy", corner_lake.root, url, f"--properties={tmp_path}/properties"])
    assert "seller_zip_code_prefix" in capsys.readouterr().out
    main(["publish", corner_lake.root, url])
    assert "|fact_payments     |5        |304.00|" in capsys.readouterr().out


def test_every_query_is_listed(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(QUERIES)


@pytest.mark.parametrize("option", ["n=many", "colour=red"])
def test_invalid_query_option_prints_accepted_options(option, capsys):
    with pytest.raises(SystemExit):
        main(["query", "top_n_categories", "anywhere", option])
    assert "the query takes n: int = 10" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["items"], "needs --warehouse"),
        (["--index-url=x", "orders"], "only the documents stream"),
    ],
)
def test_stream_options_are_validated_per_job(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(["stream", *arguments, "inbox", "output"])
    assert message in capsys.readouterr().err
