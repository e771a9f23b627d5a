import pytest

from lotledger.cli import main
from tests.builders import Sheet, make_base_tables, make_inbox_tables, make_row, values


@pytest.fixture
def lotledger(spark, tmp_path):
    """Return a function that runs a CLI command on two office files and reads its output as a DataFrame."""
    tables = make_base_tables(spark) | make_inbox_tables(
        spark,
        Sheet("Office_North_20240331.csv", [make_row("One", NLA="4")]),
        Sheet("Office_South_20240331.csv", [make_row("Two")]),
    )
    folder_expr = (
        "'inbox/Main sector/' || split_part(base_name, '_', 2) || '/2024/Q1' AS folder"
    )
    tables["source_files"] = tables["source_files"].selectExpr(
        "* EXCEPT (folder)", folder_expr
    )
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"input/{name}.parquet"))
    output_paths = (str(tmp_path / f"output{i}") for i in range(99))

    def run(*args: str):
        output_path = next(output_paths)
        main(
            [
                *args,
                f"--input={tmp_path}/input",
                f"--warehouse={tmp_path}/store",
                f"--output={output_path}",
            ]
        )
        return spark.read.parquet(output_path)

    return run


def test_load_report_sql_and_withdraw_commands_end_to_end(spark, lotledger, capsys):
    initial_load_df = lotledger(
        "load",
        "--feeds",
        "main_sector",
        "--quarter",
        "2024q1",
        "--areas",
        "NOR",
        "west",
    )
    assert values(initial_load_df, "file_name", "verdict") == [
        ("Office_North_20240331", "loaded")
    ]
    assert "No area matches: west" in capsys.readouterr().out

    file_names = "Office_North_20240331;Office_South_20240331.csv;Office_East_20240331"
    incremental_load_df = lotledger(
        "load", "--feeds", "main_sector", "--names", file_names, "--new-only"
    )
    assert values(incremental_load_df, "file_name") == ["Office_South_20240331"]
    assert "Not found: Office_East_20240331" in capsys.readouterr().out

    assert values(lotledger("report", "trends"), "city", "project_count", "stock") == [
        ("Lam Khue", 2, 4.0)
    ]

    assert values(
        lotledger("sql", "SELECT sum(nla) AS nla FROM office_current"), "nla"
    ) == [4.0]
    assert (
        values(lotledger("withdraw", "2000-01-01", "2999-01-01"), "outcome")
        == ["withdrawn_current"] * 2
    )
    assert spark.table("office").isEmpty()
