"""The command line: run the daily refresh, load raw folders, maintain or profile a store, or run a ready-made query."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee import catalog
from marquee.maintenance.film_table import update_stored_films
from marquee.maintenance.storage import compact_store
from marquee.operators.calendar import distinct_days
from marquee.plans import bronze
from marquee.plans.lake import Lake
from marquee.plans.refresh import STAGES, refresh
from marquee.plans.services import LiveService, LoggedService
from marquee.quality import profiles
from marquee.session import build_session
from marquee.sources.dataset import Dataset
from marquee.sources.fetch import http_get
from marquee.sources.raw_files import scan_detail_files


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=60)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run days from logged service answers."""
    data = Dataset(spark, args.data_dir)
    service = LoggedService(data["listing_pages"], data["detail_responses"])
    days = args.date or distinct_days(service.pages, "run_date")
    refresh(
        spark,
        args.root,
        days,
        service,
        data["country_codes"],
        data["language_codes"],
        args.stage or STAGES,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a day against the live services."""
    feeds = spark.createDataFrame(
        [(feed,) for feed in args.feed or [0]], "feed_id bigint"
    )
    service = LiveService(
        feeds,
        http_get(args.listing_url),
        http_get(args.details_url),
        args.pages,
        args.connections,
    )
    refresh(
        spark,
        args.root,
        [args.date],
        service,
        args.countries,
        args.languages,
        args.stage or STAGES,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load folders of raw JSON files into bronze."""
    lake = Lake(spark, args.root)
    if args.listings:
        print(
            bronze.load_listing_files(lake, args.listings, args.date),
            "listing rows loaded",
        )
    if args.details:
        print(
            bronze.load_detail_files(lake, args.details, args.date or dt.date.today()),
            "films loaded",
        )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the bronze and silver tables of a store, and preview silver and the dimensions."""
    lake = Lake(spark, args.root)
    _write_or_show(
        profiles.bronze_profile(lake.bronze_listings.read(), lake.bronze_movies.read()),
        None,
    )
    _write_or_show(profiles.silver_profile(lake), None)
    for name, preview in profiles.preview_tables(lake).items():
        print(name)
        _write_or_show(preview, None)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a store's bronze history into few files, without the rows that reruns appended again."""
    _write_or_show(compact_store(Lake(spark, args.root)), None)


def _edit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply newer film documents to the films of a store."""
    update_stored_films(Lake(spark, args.root), scan_detail_files(spark, args.details))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(catalog.queries()[args.name](spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(action, on_store: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        if on_store:
            added.add_argument("root", help="folder of the store")
        return added

    day = dt.date.fromisoformat
    replay = command(_replay)
    replay.add_argument(
        "--data-dir", required=True, help="folder with the request logs and lookups"
    )
    replay.add_argument(
        "--date",
        type=day,
        action="append",
        help="a day to run; default: every logged day",
    )

    live = command(_refresh)
    live.add_argument(
        "--listing-url",
        required=True,
        help="URL with {0} for the feed and {1} for the page",
    )
    live.add_argument(
        "--details-url", required=True, help="URL with {0} for the film id"
    )
    live.add_argument("--countries", required=True, help="CSV lookup of country codes")
    live.add_argument("--languages", required=True, help="CSV lookup of language codes")
    live.add_argument(
        "--feed",
        type=int,
        action="append",
        help="a feed to fetch; default: the single feed 0",
    )
    live.add_argument(
        "--pages",
        type=int,
        help="most pages per listing; a cut is reported; default: all",
    )
    live.add_argument(
        "--connections", type=int, help="requests at a time; default: one per core"
    )
    live.add_argument(
        "--date",
        type=day,
        default=dt.date.today(),
        help="the day to store under; default: today",
    )

    for run in (replay, live):
        run.add_argument(
            "--stage",
            choices=STAGES,
            action="append",
            help="a stage to run; default: all",
        )

    load = command(_load)
    load.add_argument(
        "--listings", help="folder of listing files, or of one such folder per feed"
    )
    load.add_argument("--details", help="folder of film documents")
    load.add_argument(
        "--date",
        type=day,
        help="load only this day's listings, and fail if there are none",
    )

    command(_profile)
    command(_compact)
    command(_edit).add_argument(
        "--details", required=True, help="folder of film documents"
    )

    query = command(_query, on_store=False)
    query.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data-dir", required=True, help="folder of input tables, or of a store"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with an error."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    args.action(build_session(), args)
