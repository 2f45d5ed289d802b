"""Command-line interface for the batch jobs and predefined queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from pathlib import Path

from reelwright.plans.catalog_import import ValidationFailed
from reelwright.plans.ledger_imports import (
    import_folder,
    run_export_import,
    run_withdrawal,
)
from reelwright.plans.matching import read_documents, run_bundle_export, run_match
from reelwright.plans.providers import CatalogProvider, TitleListProvider, run_providers
from reelwright.plans.recurring import run_recurring_match, run_rematch
from reelwright.plans.workflow import MODES, Workflow
from reelwright.queries import available_queries
from reelwright.runtime.run_log import (
    RunLog,
    get_latest_output_path,
    get_latest_run,
    logged_run,
)
from reelwright.runtime.session import create_session_builder
from reelwright.runtime.staging import materialize
from reelwright.settings import PRESETS, STRATEGIES, Preset, SecondProviderSettings
from reelwright.sinks.files import export_formats
from reelwright.sources.json_bundles import DamagedBundle
from reelwright.sources.routing import Location, Route, table_routes


def _parser() -> argparse.ArgumentParser:
    bool_action = argparse.BooleanOptionalAction
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--tables", help="folder with one <source>.parquet per source")
    common.add_argument(
        "--routes", type=Path, help="JSON file that routes single sources elsewhere"
    )
    common.add_argument("--output", required=True, help="folder for all outputs")
    common.add_argument("--preset", choices=PRESETS, default="default")
    common.add_argument(
        "--dry-run", action="store_true", help="print the routes and settings, and stop"
    )
    for name in (
        "validate",
        "continue-on-error",
        "write-splits",
        "keep-parents",
        "drop-documentaries",
    ):
        common.add_argument(
            f"--{name}", action=bool_action, help="overrides the preset"
        )

    parser = argparse.ArgumentParser(
        prog="reelwright", description="Import, enrich and match video catalogs."
    )
    subparsers = parser.add_subparsers(required=True)
    run = subparsers.add_parser(
        "run", parents=[common], help="run the main provider's jobs"
    )
    run.set_defaults(handler=_run_workflow)
    run.add_argument("--mode", choices=MODES, default="complete")
    run.add_argument(
        "--resume", action="store_true", help="reuse the stages that are finished"
    )
    run.add_argument("--strategy", choices=STRATEGIES)
    run.add_argument(
        "--threshold", type=float, help="least similarity and confidence, from 0 to 1"
    )
    run.add_argument(
        "--single-candidate-confidence",
        type=float,
        help="trust in a lone database candidate",
    )
    for name in (
        "use-translations",
        "include-confidence-scores",
        "write-run-metadata",
        "write-quality-report",
    ):
        run.add_argument(f"--{name}", action=bool_action, help="overrides the preset")

    deliver = subparsers.add_parser(
        "deliver", parents=[common], help="run the whole chain over a ledger of its own"
    )
    deliver.set_defaults(handler=_run_delivery)
    deliver.add_argument(
        "--mode",
        choices=["catalog_to_match", "snapshot_to_match"],
        default="catalog_to_match",
    )

    rematch = subparsers.add_parser(
        "rematch",
        parents=[common],
        help="apply the corrections to a finished run's output",
    )
    rematch.set_defaults(handler=_run_rematch)

    export = subparsers.add_parser(
        "import-export",
        parents=[common],
        help="import the newest export as a numbered run",
    )
    export.set_defaults(handler=_run_export_import)

    withdraw = subparsers.add_parser(
        "withdraw", help="take a run of 'import-export' back"
    )
    withdraw.add_argument("run_no", type=int)
    withdraw.add_argument(
        "--output", required=True, help="output folder of the imports"
    )
    withdraw.set_defaults(handler=_run_withdrawal)

    bundle = subparsers.add_parser(
        "bundle", help="write a finished run's documents as one JSON file"
    )
    bundle.add_argument("--output", required=True, help="output folder of the run")
    bundle.set_defaults(handler=_run_bundle_export)

    match = subparsers.add_parser(
        "match-bundle", help="choose the canonical ids of the documents in such a file"
    )
    match.add_argument("path", help="a bundle, or a folder of them")
    match.add_argument("--output", required=True, help="folder for the matches")
    match.set_defaults(handler=_run_bundle_match)

    providers = subparsers.add_parser(
        "providers", parents=[common], help="import several providers at once"
    )
    providers.set_defaults(handler=_run_providers)
    providers.add_argument("names", nargs="+", choices=["main", "second"])
    providers.add_argument(
        "--min-rating", type=float, help="lowest rating of the second provider's titles"
    )
    providers.add_argument(
        "--exclude-kids",
        action=bool_action,
        help="leave out the second provider's titles for kids",
    )

    query = subparsers.add_parser(
        "query", help="write the result of a ready-made query"
    )
    query.add_argument(
        "name",
        choices=available_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    query.add_argument(
        "--tables", required=True, help="folder with one <source>.parquet per source"
    )
    query.add_argument("--output", required=True, help="folder for the result")
    query.add_argument(
        "--formats", nargs="+", default=["parquet"], help="any of parquet, json and csv"
    )
    query.set_defaults(handler=_run_query)
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        handler=_list_queries
    )
    return parser


def _apply_cli_overrides[Settings](
    settings: Settings, options: argparse.Namespace
) -> Settings:
    """Return a copy of ``settings`` with fields overridden by the matching command-line options."""
    overrides = {
        name: value for name, value in vars(options).items() if value is not None
    }
    return replace(
        settings,
        **{name: overrides[name] for name in overrides.keys() & vars(settings).keys()},
    )


def _build_settings(options: argparse.Namespace) -> Preset:
    preset = PRESETS[options.preset]
    import_settings = replace(
        preset.importing,
        filters=_apply_cli_overrides(preset.importing.filters, options),
    )
    return Preset(
        _apply_cli_overrides(import_settings, options),
        _apply_cli_overrides(preset.enrichment, options),
    )


def _build_routes(options: argparse.Namespace) -> dict[str, Route]:
    routes = table_routes(options.tables) if options.tables else {}
    route_configs = (
        json.loads(options.routes.read_text(encoding="utf-8")) if options.routes else {}
    )
    for name, route in route_configs.items():
        fallback = Location(**route["fallback"]) if "fallback" in route else None
        routes[name] = Route(
            Location(**route["primary"]), fallback, route.get("backup")
        )
    if not routes:
        raise ValueError("say where the sources are, with --tables or --routes")
    return routes


def _run_workflow(options: argparse.Namespace) -> int:
    workflow = Workflow(
        create_session_builder().getOrCreate(),
        _build_routes(options),
        options.output,
        _build_settings(options),
    )
    try:
        completed_stages = workflow.run(options.mode, options.resume)
    except (ValidationFailed, FileNotFoundError):
        # The run has already logged the error.
        return 1
    for stage in completed_stages:
        print(
            f"{stage}: {get_latest_run(workflow.spark, workflow.folder(stage)).folder}"
        )
    return 0


def _run_delivery(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    try:
        print(
            run_recurring_match(
                spark,
                _build_routes(options),
                options.output,
                options.mode,
                _build_settings(options),
            ).log.folder
        )
    except (ValidationFailed, FileNotFoundError):
        # The run has already logged the error.
        return 1
    return 0


def _run_rematch(options: argparse.Namespace) -> int:
    workflow = Workflow(
        create_session_builder().getOrCreate(),
        _build_routes(options),
        options.output,
        _build_settings(options),
    )
    run_rematch(workflow, *workflow.sources(RunLog(), "id_corrections"))
    print(workflow.output("rematch", "updates"))
    return 0


def _run_export_import(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    run = run_export_import(
        spark,
        _build_routes(options),
        options.output,
        settings=_build_settings(options).importing,
    )
    print(
        f"run {run.run_no}: {get_latest_run(spark, import_folder(options.output, run.run_no)).folder}"
    )
    return 0


def _run_withdrawal(options: argparse.Namespace) -> int:
    print(
        run_withdrawal(
            create_session_builder().getOrCreate(), options.output, options.run_no
        )
    )
    return 0


def _run_bundle_export(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    documents = read_documents(
        spark, get_latest_output_path(spark, f"{options.output}/documents", "documents")
    )
    print(run_bundle_export(documents, f"{options.output}/bundle"))
    return 0


def _run_bundle_match(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    try:
        print(
            run_match(spark, options.path, options.output, bundled=True).log.path(
                "matches"
            )
        )
    except (DamagedBundle, FileNotFoundError):
        # The run has already logged the error.
        return 1
    return 0


def _run_providers(options: argparse.Namespace) -> int:
    routes = _build_routes(options)
    providers = {
        "main": CatalogProvider(routes, _build_settings(options).importing),
        "second": TitleListProvider(
            routes, _apply_cli_overrides(SecondProviderSettings(), options)
        ),
    }
    statuses = run_providers(
        create_session_builder().getOrCreate(),
        [providers[name] for name in options.names],
        options.output,
    )
    statuses.show(truncate=False)
    return 0 if statuses.filter("status = 'failed'").isEmpty() else 1


def _run_query(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    with logged_run(spark, options.output) as log:
        result = materialize(
            available_queries()[options.name](spark, options.tables), options.name
        )
        paths = export_formats(result, options.name, options.formats, log)
    print(*paths.values(), sep="\n")
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in sorted(available_queries().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    if "preset" in options:
        try:
            job_config = {
                "routes": _build_routes(options),
                "settings": _build_settings(options),
            }
        except (OSError, ValueError) as error:
            parser.error(str(error))
        if options.dry_run:
            print(json.dumps(job_config, default=asdict, ensure_ascii=False, indent=2))
            return 0
    return options.handler(options)
