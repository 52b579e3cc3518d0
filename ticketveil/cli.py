"""The command line. On a cluster, hand ``ticketveil/__main__.py`` to ``spark-submit``."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ticketveil.functions.network import NetworkConfig
from ticketveil.operators import context_words, detection, phone_numbers, spans, tokens
from ticketveil.operators.detection import Analyzer, CustomPattern
from ticketveil.operators.pretrained import NameRecognizer
from ticketveil.plans import (
    annotations,
    anonymization,
    archive,
    drafts,
    evaluation,
    experiments,
    neural_tagging,
    reports,
    tagging,
)
from ticketveil.schemas import ANONYMIZED_TYPES
from ticketveil.sources import dictionaries
from ticketveil.sources.storage import (
    committed_rows,
    list_folder_entries,
    published,
    publishing,
    get_parallelism,
    list_uncommitted_folders,
)
from ticketveil.streaming import drop_folders

# Master, memory and partitions come from spark-submit.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression takes longer than building the analyzer's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Intermediate results can hold original text, so Spark should drop them once they are out of use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_DISPLAY_ROWS = 100

JOB_MODULES = (
    *(dictionaries, tokens, detection, context_words, phone_numbers, spans),
    *(
        anonymization,
        archive,
        reports,
        drafts,
        annotations,
        evaluation,
        experiments,
        tagging,
        neural_tagging,
    ),
)

# The tables that store changes batch by batch: the layout of each, and how its rows merge.
MUTABLE_TABLES = {
    "tickets": (anonymization.ANONYMIZED_TICKETS_SCHEMA, anonymization.latest_versions),
    "archive": (archive.ARCHIVE, archive.latest_revisions),
    "counts": (drop_folders.DAILY_COUNTS_SCHEMA, drop_folders.add_up_days),
    "alerts": (drop_folders.ALERTS_SCHEMA, drop_folders.first_sightings),
    "labels": (drop_folders.LABEL_COUNTS_SCHEMA, drop_folders.add_up_labels),
}


def _table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs that need nothing but a session and the folder of the help desk's tables, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                each.name
                for each in signature.parameters.values()
                if each.default is each.empty
            ]
            if (
                required == ["spark", "folder"]
                and signature.return_annotation is DataFrame
            ):
                found[name] = function
    return found


def _build_analyzer(spark: SparkSession, args: argparse.Namespace) -> Analyzer:
    lists = dictionaries.read_dictionaries(spark, args.dictionaries)
    analyzer = Analyzer(lists, inflected_cues=args.inflected_cues).without(
        *args.without
    )
    if args.patterns:
        configuration = json.loads(
            spark.read.text(args.patterns, wholetext=True).first().value
        )
        analyzer = analyzer.with_detectors(
            *[CustomPattern(**fields).detector() for fields in configuration]
        )
    if args.tagger:
        analyzer = analyzer.with_tagger(tagging.load_tagger(spark, *args.tagger))
    if args.recognizer:
        analyzer = analyzer.with_tagger(
            neural_tagging.load_recognizer(spark, *args.recognizer)
        )
    if args.pretrained:
        analyzer = analyzer.with_tagger(NameRecognizer(spark, args.pretrained))
    return analyzer


def jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the jobs that run on a folder of tables."""
    for name, job in _table_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of those jobs, and store its result as Parquet."""
    if (job := _table_jobs().get(args.job)) is None:
        raise ValueError(f"no job {args.job}; the command 'jobs' lists them")
    with publishing(spark, args.output) as draft:
        job(spark, published(spark, args.tables)).write.parquet(draft)


def try_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what is found in one text and why, and the text as anonymized."""
    docs = spark.createDataFrame([(0, args.text)], "doc_id int, text string")
    analyzer = _build_analyzer(spark, args)
    analyzer.analyze(docs).drop("doc_id").orderBy("start_pos", "end_pos").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    print(
        anonymization.anonymize(docs, analyzer.spans(docs, args.entities))
        .first()
        .anonymized_text
    )


def analyze_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the findings in a Parquet table of doc_id and text."""
    docs = (
        spark.read.parquet(published(spark, args.input))
        .select("doc_id", "text")
        .dropDuplicates(["doc_id"])
    )
    model_spans = (
        spark.read.parquet(published(spark, args.model_spans))
        if args.model_spans
        else None
    )
    with publishing(spark, args.output) as draft:
        _build_analyzer(spark, args).analyze(
            docs, args.entities, model_spans
        ).write.parquet(draft)


def anonymize_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store an anonymized copy of a Parquet table of doc_id and text."""
    docs = (
        spark.read.parquet(published(spark, args.input))
        .select("doc_id", "text")
        .dropDuplicates(["doc_id"])
    )
    model_spans = (
        spark.read.parquet(published(spark, args.model_spans))
        if args.model_spans
        else None
    )
    with publishing(spark, args.output) as draft:
        found = _build_analyzer(spark, args).spans(docs, args.entities, model_spans)
        anonymization.anonymize(docs, found).write.parquet(draft)


def anonymize_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an anonymized copy beside one ticket file."""
    print(
        anonymization.anonymize_ticket_file(
            spark, args.file, _build_analyzer(spark, args), args.entities
        )
    )


def anonymize_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an anonymized copy of every ticket file in a folder."""
    manifest = (
        spark.read.parquet(published(spark, args.manifest)) if args.manifest else None
    )
    model_spans = (
        spark.read.parquet(published(spark, args.model_spans))
        if args.model_spans
        else None
    )
    report = anonymization.anonymize_ticket_folder(
        spark,
        args.input,
        args.output,
        _build_analyzer(spark, args),
        args.entities,
        manifest,
        model_spans,
    )
    report.groupBy("status").count().show()
    report.filter(col("status") == "missing").select("path", "status").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def anonymize_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an anonymized copy of every bulk export in a folder."""
    analyzer = _build_analyzer(spark, args)
    report = anonymization.anonymize_export_folder(
        spark, args.input, args.output, analyzer, args.entities, args.rejected
    )
    report.agg(
        count("*").alias("files"),
        *(F.sum(name).alias(name) for name in ("tickets", "replaced")),
    ).show()


def split_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the single tickets of the bulk exports in a folder as a Parquet table."""
    with publishing(spark, args.output) as draft:
        anonymization.split_export_folder(
            spark, args.input, args.rejected
        ).write.parquet(draft)


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of tickets into the table of anonymized ones."""
    deliveries = spark.read.parquet(published(spark, args.batch))
    model_spans = (
        spark.read.parquet(published(spark, args.model_spans))
        if args.model_spans
        else None
    )
    anonymization.upsert_batch(
        deliveries, args.table, _build_analyzer(spark, args), args.entities, model_spans
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the present state of an upserted or streamed table as plain Parquet."""
    if not list_folder_entries(spark, args.table, "batch="):
        raise FileNotFoundError(f"{args.table} holds no batches")
    schema, merge = MUTABLE_TABLES[args.kind]
    with publishing(spark, args.output) as draft:
        merge(committed_rows(spark, args.table, schema)).write.parquet(draft)


def locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folder that holds a committed output's files, for other tools to read."""
    print(published(spark, args.output))


def leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the hidden folders in a folder that failed or running jobs have not committed."""
    print(*list_uncommitted_folders(spark, args.folder), sep="\n")


def check_spans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort the outside models' spans in a folder of tables into accepted and quarantined ones."""
    spans.validate_model_spans(spark, args.tables, args.output).groupBy(
        "status"
    ).count().show()


def export_drafts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet table of tickets, with what is found in them, as files for the annotation tool."""
    tickets = spark.read.parquet(published(spark, args.tickets))
    model_spans = (
        spark.read.parquet(published(spark, args.model_spans))
        if args.model_spans
        else None
    )
    written = drafts.write_drafts(
        tickets, args.output, _build_analyzer(spark, args), args.per_file, model_spans
    )
    print(f"wrote {written.count()} tickets to {published(spark, args.output)}")


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn annotation files into cleaned data sets for training and evaluation."""
    folder = annotations.convert(
        spark, args.pattern, args.output, args.shares, args.seed, args.fresh_split
    )
    spark.read.parquet(f"{folder}/rejected").groupBy("problem").count().show()
    spark.read.parquet(f"{folder}/audit").groupBy("outcome", "clamped").count().show()
    spark.read.parquet(f"{folder}/label_distribution").orderBy(
        "label", "split_name"
    ).show(MAX_DISPLAY_ROWS, truncate=False)
    print(folder)


def import_annotations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new annotation files in a folder of tables into the annotated tickets."""
    tables = published(spark, args.tables)
    merged = annotations.import_annotations(
        spark, tables, args.output, args.fresh_split, args.seed
    )
    merged.groupBy("previous_split", "split_name").count().show()


def refresh_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add usernames and companies to the dictionaries, and correct the anonymized archive."""
    if args.additions:
        additions = spark.read.parquet(published(spark, args.additions))
        outcome = archive.apply_additions(spark, args.tables, args.archive, additions)
    else:
        outcome = archive.refresh_anonymized_archive(spark, args.tables, args.archive)
    outcome.groupBy("changed").count().show()


def tickets_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tickets that concern some accounts, from a stored index of mentions."""
    found = archive.tickets_of_accounts(spark, args.index, args.accounts).orderBy(
        "account", "doc_id"
    )
    for row in found.toLocalIterator():
        print(row.account, row.doc_id)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a tagger and publish it under a name and version."""
    training, dev = (
        spark.read.parquet(published(spark, path)) for path in (args.training, args.dev)
    )
    trainer = partial(
        tagging.train_linear,
        slots=args.slots,
        max_iterations=args.iterations,
        borders=args.borders,
    )
    scores = tagging.train_and_publish(
        training, dev, args.models, args.name, args.version, trainer
    )
    print(
        f"published {args.name} {args.version} with dev F1 {max(scores.values()):.4f}"
    )


def train_neural(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a neural recognizer on word vectors and publish it under a name and version."""
    tables = [
        spark.read.parquet(published(spark, path))
        for path in (args.training, args.dev, args.vectors)
    ]
    config = NetworkConfig(
        **{
            each.name: getattr(args, each.name)
            for each in dataclasses.fields(NetworkConfig)
        }
    )
    scores = neural_tagging.train_and_publish_recognizer(
        *tables, args.models, args.name, args.version, config
    )
    print(
        f"published {args.name} {args.version} with dev F1 {max(scores.values()):.4f}"
    )


def tag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a published tagger's spans for the tickets in a folder of tables."""
    tagging.apply_tagger(
        spark, args.tables, args.models, args.name, args.version, args.output
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the analyzer on an annotated data set, and store the run."""
    own_model = args.tagger or args.recognizer
    model_name = "-".join(own_model[1:]) if own_model else args.pretrained or "rules"
    samples = spark.read.parquet(published(spark, args.dataset))
    experiment = evaluation.run_experiment(
        samples, _build_analyzer(spark, args), args.results, model_name, args.dataset
    )
    experiment.scores.show(vertical=True)
    print(experiment.run_id)


def runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored runs, newest first."""
    print(*experiments.list_runs(spark, args.results), sep="\n")


def review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on a stored run, and store its lists of errors if asked to."""
    outcome = experiments.review_run(spark, args.results, args.run_id)
    outcome.report.orderBy("section", "item").show(MAX_DISPLAY_ROWS, truncate=False)
    if args.errors:
        with publishing(spark, args.errors) as draft:
            outcome.false_positives.write.parquet(f"{draft}/false_positives")
            outcome.false_negatives.write.parquet(f"{draft}/false_negatives")
            outcome.mislabels.write.parquet(f"{draft}/mislabels")


def stream_tickets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Anonymize, count or raise alerts on the tickets that land in a drop folder."""
    options = {
        "analyzer": _build_analyzer(spark, args),
        "plain_files": not args.parquet,
        "interval": args.every,
    }
    options["batch_bytes"] = args.batch_bytes
    if args.job == "anonymize":
        query = drop_folders.start_anonymization(
            spark, args.input, args.output, entities=args.entities, **options
        )
    elif args.job == "counts":
        query = drop_folders.start_daily_counts(
            spark, args.input, args.output, **options
        )
    else:
        query = drop_folders.start_secret_alerts(
            spark, args.input, args.output, **options
        )
    query.awaitTermination()


def stream_annotations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the annotation files that land in a drop folder."""
    options = {
        "plain_files": not args.parquet,
        "interval": args.every,
        "batch_bytes": args.batch_bytes,
    }
    drop_folders.start_annotation_intake(
        spark, args.input, args.output, **options
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    analyzing, replacing, guessing, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    analyzing.add_argument(
        "--dictionaries",
        metavar="FOLDER",
        help="accounts, companies, projects and word lists",
    )
    analyzing.add_argument(
        "--patterns", metavar="JSON", help="pattern detectors to add"
    )
    analyzing.add_argument(
        "--without",
        nargs="+",
        default=[],
        metavar="DETECTOR",
        help="detectors to leave out",
    )
    analyzing.add_argument(
        "--inflected-cues",
        action="store_true",
        help="count context words in any regular form",
    )
    model = analyzing.add_mutually_exclusive_group()
    for kind in ("tagger", "recognizer"):
        model.add_argument(
            f"--{kind}",
            nargs=3,
            metavar=("MODELS", "NAME", "VERSION"),
            help=f"a published {kind}",
        )
    model.add_argument(
        "--pretrained",
        metavar="FOLDER",
        help="a name recognizer to add, exported as ONNX",
    )
    replacing.add_argument(
        "--entities",
        nargs="+",
        default=ANONYMIZED_TYPES,
        metavar="TYPE",
        help="types to replace",
    )
    guessing.add_argument(
        "--model-spans", metavar="PARQUET", help="spans of outside models"
    )
    streaming.add_argument(
        "--parquet",
        action="store_true",
        help="the folder holds Parquet records, not plain files",
    )
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running after catching up, e.g. "1 minute"',
    )
    streaming.add_argument(
        "--batch-bytes",
        type=int,
        default=drop_folders.BATCH_BYTES,
        help="input per micro-batch",
    )

    parser = argparse.ArgumentParser(
        prog="ticketveil", description="Find and replace personal data in tickets."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, arguments: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument)
        return subparser

    add(jobs, "")
    add(run, "job tables output")
    add(try_text, "text", analyzing, replacing)
    own = add(analyze_table, "input output", analyzing, guessing)
    own.add_argument(
        "--entities", nargs="+", metavar="TYPE", help="types to report; all by default"
    )
    add(anonymize_table, "input output", analyzing, replacing, guessing)
    own = add(anonymize_folder, "input output", analyzing, replacing, guessing)
    own.add_argument(
        "--manifest", metavar="PARQUET", help="path and doc_id of the expected files"
    )
    add(anonymize_file, "file", analyzing, replacing)
    for own in (
        add(anonymize_exports, "input output", analyzing, replacing),
        add(split_exports, "input output"),
    ):
        own.add_argument(
            "--rejected", metavar="PARQUET", help="where to list the unreadable exports"
        )
    add(upsert, "batch table", analyzing, replacing, guessing)
    add(export, "table output").add_argument(
        "--kind", choices=MUTABLE_TABLES, required=True
    )
    add(locate, "output")
    add(leftovers, "folder")
    add(check_spans, "tables output")
    own = add(refresh_archive, "tables archive")
    own.add_argument(
        "--additions",
        metavar="PARQUET",
        help="kind and candidate; by default all that tickets reveal",
    )
    add(tickets_of, "index").add_argument("accounts", nargs="+")
    own = add(export_drafts, "tickets output", analyzing, guessing)
    own.add_argument(
        "--per-file",
        type=int,
        default=drafts.TICKETS_PER_FILE,
        help="tickets in each file",
    )
    own = add(convert, "pattern output")
    own.add_argument(
        "--shares",
        nargs=3,
        type=float,
        default=annotations.DEFAULT_SPLIT_RATIOS,
        help="training, dev, test",
    )
    for splitting in (own, add(import_annotations, "tables output")):
        splitting.add_argument(
            "--fresh-split",
            action="store_true",
            help="draw the split anew over all samples",
        )
        splitting.add_argument("--seed", type=int, default=0)
    own = add(train, "training dev models name version")
    own.add_argument(
        "--slots",
        type=int,
        default=8192,
        help="how many slots the features are hashed into",
    )
    own.add_argument(
        "--iterations", type=int, default=15, help="the optimizer's budget"
    )
    own.add_argument(
        "--borders",
        action="store_true",
        help="keep neighbouring entities of one label apart",
    )
    own = add(train_neural, "training dev vectors models name version")
    for each in dataclasses.fields(NetworkConfig):
        own.add_argument(
            f"--{each.name.replace('_', '-')}",
            type=each.type,
            default=each.default,
            help="%(default)s",
        )
    add(tag, "tables output models name version")
    add(evaluate, "dataset results", analyzing)
    add(runs, "results")
    own = add(review, "results")
    own.add_argument("--run-id", help="by default the newest run")
    own.add_argument(
        "--errors", metavar="FOLDER", help="where to store the three lists of errors"
    )
    own = add(stream_tickets, "input output", analyzing, replacing, streaming)
    own.add_argument(
        "--job", choices=("anonymize", "counts", "alerts"), default="anonymize"
    )
    add(stream_annotations, "input output", streaming)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and give the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ticketveil").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName("ticketveil")
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set("spark.sql.shuffle.partitions", get_parallelism(spark))
    try:
        args.command(spark, args)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        experiments.UnknownRunError,
        AnalysisException,
    ) as error:
        print(f"ticketveil: {error}", file=sys.stderr)
        return 1
    return 0
