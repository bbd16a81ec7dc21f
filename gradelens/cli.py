"""Command-line entry point for running jobs directly or with spark-submit."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gradelens.jobs.bivariate import run_bivariate
from gradelens.jobs.classification import run_classification
from gradelens.jobs.clustering import run_clustering
from gradelens.jobs.corrections import merge_updates, apply_updates
from gradelens.jobs.follow_up import compare_outliers_with_archive
from gradelens.jobs.generation import (
    generate_and_study,
    generate_from_name,
    run_generation,
)
from gradelens.jobs.orientation import load_model, suggest_majors, train_model
from gradelens.jobs.publication import publish_study, summary_path
from gradelens.jobs.quality import validate_students
from gradelens.jobs.rosters import (
    combine_into_cohort,
    import_rosters,
    load_rosters,
    write_file_summaries,
)
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.study import run_study
from gradelens.jobs.univariate import run_univariate
from gradelens.pupils import (
    ARCHIVED_REPORT_SCHEMA,
    MEASURES,
    BASE_STUDENT_SCHEMA,
    ROSTER_LINE_SCHEMA,
    SCHOOL_ID,
    SPEC_SCHEMA,
    STUDENT_SCHEMA,
    UPDATE_SCHEMA,
    deduplicate_newcomers,
)
from gradelens.queries import get_query_catalog, feeds
from gradelens.settings import Config, load_config
from gradelens.sources.csv_folder import read_lines
from gradelens.sources.editions import publish_parquet
from gradelens.sources.json_files import export_json, read_json
from gradelens.sources.tables import read_students, require_columns
from gradelens.streaming.home import StreamContext

CommandHandler = Callable[[SparkSession, Namespace, Config], DataFrame]

_MAX_DISPLAY_ROWS = 20
# Let Spark clean up unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
_SESSION_CONFIG = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
_PUPIL_SCHEMA_WITH_SCHOOL = f"{BASE_STUDENT_SCHEMA}, {SCHOOL_ID} BIGINT"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its summary as JSON."""
    arguments = _build_parser().parse_args(argv)
    config = load_config(arguments.config) if arguments.config else Config()
    spark = (
        SparkSession.builder.appName("gradelens")
        .config(map=_SESSION_CONFIG)
        .getOrCreate()
    )
    rows = arguments.command(spark, arguments, config).take(_MAX_DISPLAY_ROWS)
    print(
        json.dumps(
            [row.asDict(recursive=True) for row in rows], indent=2, ensure_ascii=False
        )
    )


def _cmd_run(spark: SparkSession, arguments: Namespace, config: Config) -> DataFrame:
    """Generate a cohort seeded from a name, export it as CSV and analyse the export."""
    if arguments.size is not None:
        config = replace(
            config, cohort=replace(config.cohort, n_students=arguments.size)
        )
    if arguments.generate_only:
        return generate_from_name(
            spark, arguments.name, arguments.output, config
        ).summary()
    return generate_and_study(
        spark, arguments.name, arguments.output, config
    ).overview()


def _cmd_generate(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Generate, export and profile a cohort for each row of a settings table."""
    specs_df = require_columns(spark.read.parquet(arguments.specs), SPEC_SCHEMA)
    return run_generation(specs_df, arguments.output, config.orientation).summary()


def _cmd_study(spark: SparkSession, arguments: Namespace, config: Config) -> DataFrame:
    """Run all four analyses, or resume an interrupted run."""
    return run_study(
        *_load_analysis_inputs(spark, arguments, config), fresh=arguments.fresh
    ).overview()


def _cmd_publish(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Publish the student table and the four reports to fixed paths, replacing the previous version."""
    students_df, output_dir, scope = _load_analysis_inputs(spark, arguments, config)
    if arguments.updates:
        students_df = apply_updates(
            students_df,
            require_columns(spark.read.parquet(arguments.updates), UPDATE_SCHEMA),
        )
    publish_study(students_df, output_dir, scope)
    return read_json(spark, summary_path(output_dir, "univariate"))


def _cmd_univariate(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Compute descriptive statistics for grades and detect outliers."""
    return run_univariate(*_load_analysis_inputs(spark, arguments, config)).summary()


def _cmd_bivariate(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Analyse the relationship between attendance and grade."""
    return run_bivariate(*_load_analysis_inputs(spark, arguments, config)).summary()


def _cmd_clustering(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Cluster students into typical profiles."""
    return run_clustering(
        *_load_analysis_inputs(spark, arguments, config), arguments.univariate_report
    ).summary()


def _cmd_classification(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Predict the major and analyse the errors."""
    return run_classification(
        *_load_analysis_inputs(spark, arguments, config)
    ).summary()


def _cmd_check(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Split student records into valid and invalid rows."""
    students_df = read_students(
        spark, arguments.students, arguments.format, _PUPIL_SCHEMA_WITH_SCHOOL
    )
    return validate_students(
        students_df, spark.read.parquet(arguments.schools), arguments.output
    ).summary()


def _cmd_merge(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Merge updates into a stored copy of the student table."""
    students_df = read_students(
        spark, arguments.students, arguments.format, STUDENT_SCHEMA
    )
    updates_df = require_columns(spark.read.parquet(arguments.updates), UPDATE_SCHEMA)
    store = merge_updates(students_df, updates_df, arguments.output)
    if arguments.compact:
        store.compact()
    return store.pupils().groupBy("origin").count()


def _cmd_rosters(
    spark: SparkSession, arguments: Namespace, config: Config
) -> DataFrame:
    """Load uploaded CSV lines, quarantine invalid ones and summarise each file."""
    lines_df = (
        read_lines(spark, arguments.lines)
        if arguments.format == "csv"
        else spark.read.parquet(arguments.lines)
    )
    rosters = load_rosters(
        require_columns(lines_df, ROSTER_LINE_SCHEMA), f"{arguments.output}/lines"
    )
    if arguments.study:
        return run_study(
            combine_into_cohort(rosters),
            f"{arguments.output}/study",
            AnalysisScope(config.study),
        ).overview()
    return write_file_summaries(rosters, f"{arguments.output}/reports")


def _cmd_import(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Import a folder of CSV files into one student table and count the quarantined lines by reason."""
    return (
        import_rosters(spark, arguments.folder, arguments.output)
        .quarantine.groupBy("reason")
        .count()
    )


def _cmd_follow_up(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Compare each school's grade outliers with those of its latest archived report."""
    students_df = read_students(
        spark, arguments.students, arguments.format, _PUPIL_SCHEMA_WITH_SCHOOL
    )
    archive_df = require_columns(
        spark.read.parquet(arguments.archive), ARCHIVED_REPORT_SCHEMA
    )
    comparison_df = compare_outliers_with_archive(
        students_df, archive_df, f"{arguments.output}/univariate"
    )
    return (
        publish_parquet(comparison_df, f"{arguments.output}/follow-up")
        .groupBy("status")
        .count()
    )


def _cmd_orient(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Suggest a major for each new student using the saved model."""
    model_dir = f"{arguments.output}/model"
    suggestions_dir = f"{arguments.output}/suggestions"
    if arguments.train:
        train_model(read_students(spark, arguments.train), model_dir)
    newcomers_df = deduplicate_newcomers(
        spark.read.parquet(arguments.newcomers), *MEASURES
    )
    return read_json(
        spark,
        export_json(
            suggest_majors(newcomers_df, load_model(spark, model_dir)), suggestions_dir
        ),
    )


def _cmd_stream(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Run or resume a streaming job on a folder of tables."""
    stream_context = StreamContext(spark, arguments.output, arguments.interval)
    return getattr(feeds, arguments.job)(spark, arguments.tables, stream_context)


def _cmd_query(spark: SparkSession, arguments: Namespace, _: Config) -> DataFrame:
    """Run a predefined query on a folder of tables and write the result as Parquet."""
    return publish_parquet(
        get_query_catalog()[arguments.name](spark, arguments.tables), arguments.output
    )


def _load_analysis_inputs(
    spark: SparkSession, arguments: Namespace, config: Config
) -> tuple[DataFrame, str, AnalysisScope]:
    if arguments.per_school or arguments.schools:
        schools_df = (
            spark.read.parquet(arguments.schools) if arguments.schools else None
        )
        schema = _PUPIL_SCHEMA_WITH_SCHOOL
        scope = AnalysisScope.per_school(schools_df, config.study)
    else:
        schema = BASE_STUDENT_SCHEMA
        scope = AnalysisScope(config.study)
    return (
        read_students(spark, arguments.students, arguments.format, schema),
        arguments.output,
        scope,
    )


def _build_parser() -> ArgumentParser:
    config_parser = ArgumentParser(add_help=False)
    config_parser.add_argument("--config", help="TOML file with settings")
    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument("students", help="the pupil table")
    input_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    analysis_parser = ArgumentParser(
        add_help=False, parents=[input_parser, config_parser]
    )
    analysis_parser.add_argument(
        "--per-school", action="store_true", help="analyse every school on its own"
    )
    analysis_parser.add_argument(
        "--schools",
        help="Parquet table of each school's own settings; implies --per-school",
    )

    parser = ArgumentParser(
        prog="gradelens", description="Statistical studies of pupil tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: CommandHandler, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(command=handler, config=None)
        return subparser

    run_parser = add_command("run", _cmd_run, config_parser)
    run_parser.add_argument(
        "name", help="the group leader's name, which decides the draws"
    )
    run_parser.add_argument("--size", type=int, help="number of pupils")
    run_parser.add_argument(
        "--generate-only",
        action="store_true",
        help="stop after the export and its profile",
    )
    add_command("generate", _cmd_generate, config_parser).add_argument(
        "specs", help="Parquet table of cohort settings"
    )
    add_command("study", _cmd_study, analysis_parser).add_argument(
        "--fresh", action="store_true", help="do not resume a stopped study"
    )
    add_command("publish", _cmd_publish, analysis_parser).add_argument(
        "--updates", help="Parquet table of corrections to apply first"
    )
    add_command("univariate", _cmd_univariate, analysis_parser)
    add_command("bivariate", _cmd_bivariate, analysis_parser)
    add_command("clustering", _cmd_clustering, analysis_parser).add_argument(
        "--univariate-report", help="new or archived grade report"
    )
    add_command("classification", _cmd_classification, analysis_parser)
    add_command("check", _cmd_check, input_parser).add_argument(
        "schools", help="Parquet table of the known schools"
    )
    merge_parser = add_command("merge", _cmd_merge, input_parser)
    merge_parser.add_argument("updates", help="Parquet table of corrections")
    merge_parser.add_argument(
        "--compact",
        action="store_true",
        help="rewrite the copy with all corrections folded in",
    )
    rosters_parser = add_command("rosters", _cmd_rosters, config_parser)
    rosters_parser.add_argument(
        "lines",
        help="Parquet table of file_id, line_no and line_text, or a folder of CSV files",
    )
    rosters_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    rosters_parser.add_argument(
        "--study",
        action="store_true",
        help="run the four analyses on all files as one cohort",
    )
    add_command("import", _cmd_import).add_argument(
        "folder", help="folder of headed CSV files"
    )
    add_command("follow-up", _cmd_follow_up, input_parser).add_argument(
        "archive", help="Parquet table of archived JSON reports"
    )
    orient_parser = add_command("orient", _cmd_orient)
    orient_parser.add_argument("newcomers", help="Parquet table of newcomers")
    orient_parser.add_argument(
        "--train",
        metavar="STUDENTS",
        help="first train and save the model on this pupil table",
    )
    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=get_query_catalog(["feeds"]))
    stream_parser.add_argument("tables", help="folder of Parquet tables")
    stream_parser.add_argument(
        "--interval",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    return parser
