"""Check that every CLI command runs and writes results to its output path."""

from pathlib import Path

import pytest

from friperie.cli import main
from friperie.reports import available_queries
from tests.support import read_csv_rows

COMMANDS = [
    "validate",
    "archive",
    "collect-catalog --brands 101,104 --categories all --pages 2 --import-state",
    "plan-catalog --brands 101 --categories all --pages 2 --order newest_first",
    "facet-items --facets color seller.id --price-starts 0 100",
    "merge-catalog --import-saved",
    "compact-catalog",
    "audit-catalog",
    "resume-search",
    "publish --kind dated",
    "enrich-conditions",
    "stream errors",
    "report facet_counts --csv",
]


def run(spark, data_root: Path, command: str, output: str) -> None:
    main(
        [*command.split(), "--data", str(data_root / "sf0.001"), "--output", output],
        spark,
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_results(spark, data_root, output, command):
    run(spark, data_root, command, output)
    assert any(Path(output).parent.rglob("part-*"))


def test_search_command_filters_on_typed_columns(spark, data_root, output):
    run(
        spark,
        data_root,
        "search --where sold false --facets sold --page-size 3",
        output,
    )
    rows = read_csv_rows(output)
    assert [row["label"] for row in rows if row["section"] == "facet"] == ["false"]
    assert sum(row["section"] == "item" for row in rows) == 3


def test_targeted_run_requires_categories(spark, data_root, output):
    with pytest.raises(SystemExit):
        run(spark, data_root, "collect-catalog --brands 101", output)


def test_score_command_uses_saved_model(spark, data_root, output):
    run(spark, data_root, "train category", f"{output}/model")
    run(
        spark,
        data_root,
        f"score category --model-dir {output}/model",
        f"{output}/scores",
    )
    assert any(Path(output, "model", "predictions").glob("part-*"))
    assert any(Path(output, "scores").glob("part-*"))


def test_describe_covers_every_query(capsys):
    main(["describe"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(available_queries())
    main(["describe", "price_by_condition"])
    assert "four rows" in capsys.readouterr().out


def test_collects_only_requested_brands(spark, data_root, output):
    run(spark, data_root, "collect-search-brands --brands 101", output)
    assert [folder.name for folder in Path(output, "csv").glob("*=*")] == [
        "requested_brand=101"
    ]


def test_prices_from_previous_export_match_prices_from_pages(spark, data_root, output):
    run(spark, data_root, "export-shops", output)
    run(
        spark,
        data_root,
        f"export-shop-prices --articles {output}_all_products",
        f"{output}_a",
    )
    run(spark, data_root, "export-shop-prices", f"{output}_b")
    from_export, from_pages = (
        read_csv_rows(f"{output}_{name}_price_by_condition") for name in "ab"
    )
    assert from_export == from_pages != []


def test_exports_stored_walk(spark, data_root, output):
    run(spark, data_root, "resume-catalog --import-saved", output)
    run(spark, data_root, "export-walks", output)
    assert any(Path(output, "csv").rglob("part-*.csv"))


def test_stored_search_run_is_exported_enriched_and_searched(spark, data_root, output):
    run(
        spark,
        data_root,
        "collect-search-categories --taxonomy macro --single --restart",
        output,
    )
    run(spark, data_root, "export-search-categories --single", output)
    run(
        spark,
        data_root,
        f"enrich-conditions --listings {output}/single --stored",
        f"{output}/a",
    )
    run(
        spark,
        data_root,
        f"search --listings {output}/a --facets condition",
        f"{output}/b",
    )
    assert any(Path(output, "single_csv").rglob("part-*.csv"))
    assert "bon état" in {row["label"] for row in read_csv_rows(f"{output}/b")}
