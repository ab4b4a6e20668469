"""Command-line interface with one subcommand per job, built from its signature and docstring."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.plans.audiences import jobs as audiences
from earshot.plans.campaign import jobs as campaign
from earshot.plans.deliveries import jobs as deliveries
from earshot.plans.deliveries import history, ledger, nightly, retention, tables
from earshot.plans.models import jobs as models
from earshot.plans.recommendations import jobs as recommendations
from earshot.plans.sends import jobs as sends
from earshot.plans.staging import jobs as staging
from earshot.plans.targeting import jobs as targeting
from earshot.registry import all_queries
from earshot.sources.models import load_model, read_mllib_model
from earshot.sources.outputs import write_parquet
from earshot.sources.store import Store
from earshot.streaming import clicks, conversions, plays
from earshot.streaming.sends import PUSHED_CTR, publish_pushed_ctr
from earshot.streaming.sinks import await_all

SHOWN_ROWS = 20
WAREHOUSE_TABLES = (
    tables.USERS,
    tables.REPORT,
    deliveries.CREDITS,
    ledger.LOADED_FILES,
    history.PLAYS,
    history.CREDITS,
    history.RESTATED_COUNTS,
    history.SONG_PLAYS,
    history.USER_PLAYS,
    retention.RETIRED_COUNTS,
    *nightly.CLICK_TABLES.values(),
    nightly.REJECTED_LINES,
    nightly.ARTIST_TOTALS,
    models.RECOMMENDATIONS,
    models.HIT_TOTALS,
    targeting.MEMBERS,
    targeting.AUDIENCES,
    sends.PUSH_FEATURES,
    tables.PLAY_COUNTS,
    plays.HOURLY_PLAYS,
    plays.USER_VECTORS,
    clicks.SCORED_CLICKS,
    conversions.MATCHES,
    PUSHED_CTR,
)


def run_query(spark: SparkSession, name: str, data_folder: str) -> DataFrame:
    """Run the named query against a data folder. See the README for available queries."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from: {', '.join(queries)}")
    return queries[name](spark, data_folder)


def read_table(spark: SparkSession, store_folder: str, name: str) -> DataFrame:
    """Read the current rows of a table in a store."""
    store = Store(spark, store_folder)
    available = {table.name: table for table in WAREHOUSE_TABLES if table in store}
    if name not in available:
        raise ValueError(
            f"no table {name!r} in {store_folder}; it holds {sorted(available)}"
        )
    return store.read(available[name])


def unused_folders(spark: SparkSession, store_folder: str) -> list[str]:
    """List store folders that no table references any more, for a retention job to delete."""
    return Store(spark, store_folder).unused_folders()


def top_users(
    spark: SparkSession, model_folder: str, artists: str, k: int = 5
) -> DataFrame:
    """Find the top users for `artists`: comma-separated ids, or a Parquet table of artist_id."""
    try:
        df = spark.createDataFrame(
            [(int(i),) for i in artists.split(",")], "artist_id bigint"
        )
    except ValueError:
        df = spark.read.parquet(artists)
    return recommendations.top_users_for_artists(spark, model_folder, df, k)


def import_model(
    spark: SparkSession,
    source_folder: str,
    model_folder: str,
    mllib_dictionary: str | None = None,
    overwrite: bool = False,
) -> None:
    """Validate a model's three plain tables and save them as a model folder.

    If `mllib_dictionary`, a Parquet table of (user_id, user_key), is given, the source is instead
    read as a saved MLlib MatrixFactorizationModel.
    """
    if mllib_dictionary is None:
        model = load_model(spark, source_folder)
    else:
        model = read_mllib_model(
            spark, source_folder, spark.read.parquet(mllib_dictionary)
        )
    models.import_model(model, model_folder, overwrite)


COMMANDS: dict[str, Callable] = {
    "campaign": campaign.run_campaign,
    "ctr-intervals": campaign.report_intervals,
    "prepare": staging.prepare,
    "report-clusters": staging.report_clusters,
    "train": models.train_model,
    "import-model": import_model,
    "export-model": models.export_model,
    "compare-models": recommendations.compare_models,
    "refresh-model": models.refresh_model,
    "tune": models.tune_model,
    "holdout": models.recommend_with_holdout,
    "top-users": top_users,
    "top-artists": recommendations.top_artists_for_users,
    "send-lists": targeting.write_send_lists,
    "target-by-artist": targeting.target_by_artist,
    "target-by-taste": targeting.target_by_taste,
    "learn-audiences": targeting.learn_audiences,
    "export-audiences": audiences.export_audiences,
    "pushed-ctr": sends.report_pushed_ctr,
    "push-features": sends.store_push_features,
    "validate": deliveries.validate_delivery,
    "extend-dictionary": deliveries.extend_dictionary,
    "merge-credits": deliveries.merge_song_credits,
    "merge-play-counts": deliveries.merge_play_counts,
    "refresh-report": deliveries.refresh_report,
    "preview-corrections": nightly.preview_corrections,
    "apply-delivery": nightly.apply_delivery,
    "retire-plays": retention.retire_old_plays,
    "stream-ingest": plays.ingest_activity,
    "stream-play-counts": plays.count_plays,
    "stream-hourly-plays": plays.count_hourly_plays,
    "stream-user-ids": plays.assign_user_ids,
    "stream-user-vectors": plays.update_user_vectors,
    "stream-distinct-clicks": clicks.pass_distinct_clicks,
    "stream-report": clicks.publish_report,
    "stream-scores": clicks.score_clicks,
    "stream-conversions": conversions.match_clicks_to_plays,
    "stream-pushed-ctr": publish_pushed_ctr,
    "read-table": read_table,
    "unused-folders": unused_folders,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master, memory and credentials come from Spark's own configuration."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args["command"]]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"earshot {args['command']}").getOrCreate()
    try:
        result = job(spark, **_build_job_arguments(job, args))
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"earshot: {error}") from error
    _output_result(result, args.get("save_to"))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="earshot", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("`", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_cli_parameters(job):
            _add_parameter(subparser, parameter)
        return_type = inspect.signature(job).return_annotation
        if DataFrame in (return_type, *typing.get_args(return_type)):
            subparser.add_argument(
                "--save-to", help="a new folder for the result, as Parquet"
            )
    return parser


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the session, except Python-only ones with tuple defaults."""
    parameters = list(inspect.signature(job).parameters.values())[1:]
    return [
        parameter
        for parameter in parameters
        if not isinstance(parameter.default, tuple)
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    else:
        _add_option(parser, parameter.name, parameter.annotation, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    arg_type = (typing.get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _build_job_arguments(job: Callable, args: dict) -> dict:
    job_kwargs = {}
    for parameter in _get_cli_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                f.name: args[f.name] for f in dataclasses.fields(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        else:
            job_kwargs[parameter.name] = args[parameter.name]
    return job_kwargs


def _output_result(result, save_to: str | None) -> None:
    if isinstance(result, DataFrame) and save_to:
        write_parquet(result, save_to)
    elif isinstance(result, DataFrame):
        result.show(SHOWN_ROWS)
    elif isinstance(result, staging.StagedTable):
        print(f"{result.row_cnt} rows staged")
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, StreamingQuery):
        await_all(result)
