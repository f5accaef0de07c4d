"""Run a job on the tables of a data folder and keep its results in an output folder."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from friperie import commands
from friperie.catalog.browse import SORT_ORDERS
from friperie.catalog.collection import MODES
from friperie.catalog.items import MAX_PAGES
from friperie.catalog.taxonomy import ALL
from friperie.reports import available_queries
from friperie.search import browse
from friperie.search.item_facets import ITEM_FACETS
from friperie.search.snapshots import SEARCH_HOST
from friperie.search.taxonomy import TAXONOMIES
from friperie.session import build_session

_ID_LIST_HELP = "comma-separated ids, or 'all'"
_LISTINGS_HELP = (
    "a table that an earlier job has stored; default: the search_snapshots table"
)


def describe(name: str | None) -> str:
    """What a ready-made query returns; without a name, one line about each of them."""
    texts = {
        known: inspect.getdoc(query) for known, query in available_queries().items()
    }
    if name:
        return texts[name]
    return "\n".join(
        f"{known:30}{text.splitlines()[0]}" for known, text in texts.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """One sub-command for each job."""
    parser = argparse.ArgumentParser(prog="friperie", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], by_brand: bool = False
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        options = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.add_argument("--data", required=True, help="folder of the input tables")
        options.add_argument("--output", required=True, help="where the results go")
        if by_brand:
            options.add_argument(
                "--brands", type=_brand_ids, default=ALL, help=_ID_LIST_HELP
            )
        options.set_defaults(run=run)
        return options.add_argument

    option = command(commands.import_files)
    option("table", choices=commands.IMPORTS)
    option(
        "--walk",
        action="store_true",
        help="catalogue pages are from walks, not targeted runs",
    )

    command(commands.validate)
    command(commands.archive)

    option = command(commands.plan_catalog)
    option("--brands", required=True, type=_brand_ids, help=_ID_LIST_HELP)
    option("--categories", required=True, help=_ID_LIST_HELP)
    option("--pages", type=int, default=MAX_PAGES, help="pages to ask for in each feed")
    option("--order", choices=["", *SORT_ORDERS], help="default: relevance")

    option = command(commands.collect_catalog)
    option("--brands", required=True, type=_brand_ids, help=_ID_LIST_HELP)
    option("--categories", required=True, help=_ID_LIST_HELP)
    option(
        "--pages", type=int, default=MAX_PAGES, help="most pages to read of one feed"
    )
    option("--mode", choices=MODES, default="delta")
    option(
        "--import-state", action="store_true", help="start from the feed_state table"
    )

    option = command(commands.resume_catalog, by_brand=True)
    option(
        "--start-category", type=int, help="default: each brand's last saved category"
    )
    option(
        "--import-saved",
        action="store_true",
        help="start from the catalog_listings table",
    )

    command(commands.export_walks, by_brand=True)

    option = command(commands.merge_catalog)
    option(
        "--import-saved",
        action="store_true",
        help="also merge the catalog_listings table",
    )

    command(commands.compact_catalog)
    command(commands.audit_catalog)
    command(commands.collect_search_brands, by_brand=True)

    option = command(commands.collect_search_categories, by_brand=True)
    option("--taxonomy", choices=TAXONOMIES, default="full")
    option(
        "--single",
        action="store_true",
        help="keep one file for each brand, not one a date",
    )
    option(
        "--restart",
        action="store_true",
        help="collect only requests that have new fetches",
    )

    option = command(commands.export_search_categories, by_brand=True)
    option(
        "--single",
        action="store_true",
        help="export the single files, not the dated ones",
    )

    option = command(commands.resume_search, by_brand=True)
    option("--listings", help=_LISTINGS_HELP)
    option("--taxonomy", choices=TAXONOMIES, default="full")

    option = command(commands.publish, by_brand=True)
    option("--kind", choices=("dated", "full"), default="dated")

    option = command(commands.search)
    usual = browse.SearchRequest()
    option("--listings", help=_LISTINGS_HELP)
    option("--where", nargs=2, action="append", default=[], metavar=("FIELD", "VALUE"))
    option("--text", default="", help="text that the name must contain")
    option("--facets", nargs="*", default=usual.facets)
    option("--fields", nargs="*", default=usual.fields)
    option("--order", choices=browse.SORT_ORDERS, default=usual.order)
    option("--page", type=int, default=usual.page_no, help="counted from 0")
    option("--page-size", type=int, default=usual.page_size)

    option = command(commands.facet_items)
    option(
        "--facets",
        nargs="*",
        default=ITEM_FACETS,
        help="known facets, or dotted item paths",
    )
    option(
        "--price-starts",
        nargs="+",
        type=int,
        default=browse.PRICE_RANGE_STARTS,
        help="in cents",
    )

    option = command(commands.enrich_conditions)
    option("--listings", help=f"a .csv location, or {_LISTINGS_HELP}")
    option(
        "--stored",
        action="store_true",
        help="keep a table for searches, instead of CSV",
    )
    option(
        "--host", default=SEARCH_HOST, help="what the listings' links are relative to"
    )

    option = command(commands.export_shops)
    option(
        "--brand",
        action="append",
        default=[],
        help="a brand's name; default: all brands",
    )

    option = command(commands.export_shop_prices)
    option(
        "--articles",
        help="the CSV articles of an earlier export; default: the shop pages",
    )

    option = command(commands.train)
    option("model", choices=commands.TRAINERS)

    option = command(commands.score)
    option("model", choices=commands.SCORERS)
    option("--model-dir", required=True, help="the output of the training run")

    option = command(commands.stream)
    option("job", choices=commands.STREAMS)
    option("--every", help="keep running at this interval, such as '5 minutes'")
    option(
        "--responses",
        help="follow this folder of raw catalogue responses, not the table",
    )
    option(
        "--lateness", help="forget sightings that are this much older, such as '3 days'"
    )

    option = command(commands.report)
    option(
        "name",
        choices=available_queries(),
        metavar="NAME",
        help="see the describe command",
    )
    option("--csv", action="store_true", help="write CSV instead of Parquet")

    options = choices.add_parser(
        "describe", help=describe.__doc__, description=describe.__doc__
    )
    options.add_argument("name", nargs="?", choices=available_queries(), metavar="NAME")
    options.set_defaults(run=describe)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse a command line and run its job."""
    args = build_parser().parse_args(arguments)
    if args.run is describe:
        print(describe(args.name))
        return
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    args.run(spark or build_session(), args)


def _brand_ids(text: str) -> list[int] | str:
    return (
        ALL
        if text.strip().lower() == ALL
        else [int(token) for token in text.split(",")]
    )
