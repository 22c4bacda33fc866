"""Commands for publishing to and maintaining versioned tables."""

from chunkyard.cli.arguments import Commands
from chunkyard.operators.revisions import RevisionSpec
from chunkyard.operators.uploads import file_versions
from chunkyard.operators.validation import load_rules
from chunkyard.plans import maintenance, publishing
from chunkyard.sources import files
from chunkyard.sources.versioned import VersionedTable


def register(commands: Commands) -> None:
    """Register the table subcommands."""
    parser = commands.add(
        "publish source table",
        _publish,
        "make a Parquet dataset the next version of a table",
    )
    parser.add_argument(
        "--folders", nargs="+", default=[], metavar="COLUMN", help="partition columns"
    )

    parser = commands.add(
        "validate source declarations dataset table quarantine",
        _validate,
        "publish the rows that keep a dataset's declared schema, and quarantine the others",
    )
    parser.add_argument(
        "--repair", action="store_true", help="then add the rows that can be mended"
    )

    parser = commands.add(
        "merge source table quarantine",
        _merge,
        "merge the latest row of each key into a table",
    )
    parser.add_argument("--key", required=True, metavar="COLUMN")
    parser.add_argument(
        "--revised-at", required=True, metavar="COLUMN", help="a time, as text"
    )
    parser.add_argument(
        "--row-id", default="record_id", metavar="COLUMN", help="breaks ties"
    )

    parser = commands.add(
        "compact table",
        _compact,
        "drop the rows that later runs stored again, and merge small files",
        required=["--compared"],
    )
    parser.add_argument(
        "--run", default="run_date", metavar="COLUMN", help="tells the runs apart"
    )

    commands.add(
        "drop-replaced table listing",
        _drop_replaced,
        "delete the rows of uploads that were sent again under the same path",
    )

    parser = commands.add(
        "archive table listing archive", _archive, "move old rows to a monthly archive"
    )
    parser.add_argument(
        "--retention-days", type=int, default=maintenance.RETENTION_DAYS
    )

    parser = commands.add(
        "restore table", _restore, "make an earlier version current again"
    )
    parser.add_argument("version", type=int)

    commands.add("versions table", _versions, "list the versions of a table")


def _publish(spark, source, table, folders):
    files.require_disjoint_paths(spark, source, table)
    VersionedTable(spark, table).overwrite(
        spark.read.parquet(source), folders, label="published"
    )


def _validate(spark, source, declarations, dataset, table, quarantine, repair):
    files.require_disjoint_paths(spark, source, table, quarantine)
    rules = load_rules(spark.read.parquet(declarations), dataset)
    if not rules:
        raise ValueError(f"{declarations} declares no column of {dataset}")
    outputs = publishing.validate_and_publish(
        spark.read.parquet(source), rules, table, quarantine
    )
    if repair:
        target_table = VersionedTable(spark, table)
        publishing.reprocess_quarantined(
            outputs.quarantined, rules, target_table, "record_id"
        )
    return outputs.quarantined.groupBy("bad_column").count()


def _merge(spark, source, table, quarantine, key, revised_at, row_id):
    files.require_disjoint_paths(spark, source, table, quarantine)
    source_df = spark.read.parquet(source)
    target_table = VersionedTable(spark, table)
    spec = RevisionSpec(
        key, revised_at, [name for name in source_df.columns if name != row_id]
    )
    publishing.upsert_latest(source_df, target_table, spec, row_id, quarantine)
    return target_table.read().groupBy("outcome").count()


def _compact(spark, table, compared, run):
    maintenance.compact(VersionedTable(spark, table), compared, run)


def _drop_replaced(spark, table, listing):
    versions_df = file_versions(spark.read.parquet(listing))
    return maintenance.delete_superseded(VersionedTable(spark, table), versions_df)


def _archive(spark, table, listing, **options):
    live_table = VersionedTable(spark, table)
    maintenance.archive_old_rows(live_table, spark.read.parquet(listing), **options)


def _restore(spark, table, version):
    VersionedTable(spark, table).restore(version)
    return _versions(spark, table)


def _versions(spark, table):
    return VersionedTable(spark, table).history().orderBy("version_no", ascending=False)
