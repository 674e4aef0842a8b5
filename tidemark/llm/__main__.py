"""Run a corpus plan on a folder of Parquet tables, and print or save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.llm import plans

_PLANS = (
    plans.document_languages,
    plans.toxicity_scores,
    plans.license_scan,
    plans.boilerplate_removal,
    plans.document_classes,
    plans.embedding_classes,
    plans.embedding_neighbours,
    plans.token_digests,
    plans.sequence_packing,
    plans.page_archive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="python -m tidemark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in _PLANS:
        command = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        command.add_argument(
            "data_dir", help="folder with a <table>.parquet for each table"
        )
        command.add_argument(
            "--output", help="save the whole result as Parquet in this new folder"
        )
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tidemark {args.plan.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result_df = args.plan(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
