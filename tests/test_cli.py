"""The command-line entry point runs a write job and prints its summary."""

from __future__ import annotations

import tempfile

from tavola import cli


def test_load_and_report_commands(spark, seed_dir, capsys):
    root = tempfile.mkdtemp(prefix="tavola-cli-")
    assert cli.main(["load-loyalty", "--source", seed_dir, "--tables", f"{root}/tables"]) == 0
    assert "diner_purchases\t15" in capsys.readouterr().out
    assert cli.main(["loyalty-reports", "--source", seed_dir, "--tables", f"{root}/tables",
                     "--out", f"{root}/reports"]) == 0
    out = capsys.readouterr().out
    assert "customer_spend\t3" in out and "membership_ledger\t15" in out


def test_replace_ratings_extend_catalogue_and_refresh(spark, seed_dir, capsys):
    root = tempfile.mkdtemp(prefix="tavola-cli-")
    tables = ["--tables", f"{root}/tables"]
    cli.main(["load-delivery", "--source", seed_dir, *tables])
    capsys.readouterr()
    ratings = f"{seed_dir}/runner_ratings.parquet"
    assert cli.main(["replace-ratings", "--ratings", ratings, *tables]) == 0
    stored = spark.read.parquet(f"{root}/tables/runner_ratings.parquet").count()
    assert capsys.readouterr().out == f"runner_ratings\t{stored}\n"
    new = ["--pizza", "3=Supreme", "--recipe", "3=1, 5", "--topping", "13=Olives"]
    assert cli.main(["extend-catalogue", *new, *tables]) == 0
    assert "pizza_names\t3" in capsys.readouterr().out

    refresh = ["refresh", "--source", seed_dir, "--ratings", ratings, "--out", f"{root}/reports", *new, *tables]
    assert cli.main(refresh) == 0
    first = capsys.readouterr().out
    assert "table\tpizza_names\t3" in first and "report\tcustomer_spend\t3" in first
    assert cli.main(refresh) == 0
    assert capsys.readouterr().out == first
    recipes = spark.read.parquet(f"{root}/reports/recipe_ingredients").where("pizza_name = 'Supreme'")
    assert recipes.count() == 2
